"""Main content extraction from web pages by scoring each page's DOM tree.

Boilerplate elements are filtered out by tag, ARIA role, class name or id. Each remaining paragraph
is scored on its length and comma count, and the score propagates to its ancestors with a weight
that decays at each level. Container scores are penalized by link density. The best container is
selected, along with any siblings that score well or look like prose.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopclock.llm.frames import BatchColumns, map_slices, to_utf8_bytes
from stopclock.llm.html_tree import HEADING_TAGS, Element, Page

# Tags, ARIA roles and class/id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer menu nav object select svg template
    video""".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
ARTICLE_TAGS = frozenset(["article", "main"])
# Paragraph-level elements and lists of them, which are not candidate article containers.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption li ol p pre summary tbody thead tr ul".split()
)

NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar or tag-cookies don't indicate the element's own purpose.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
SHORT_CHARS, PROSE_CHARS = 25, 80
PROSE_LINK_SHARE, MENU_LINK_SHARE = 0.25, 0.8

ContainerMap = dict[Element, Element]


class Paragraph(NamedTuple):
    """A text block's enclosing element, visible text and number of characters inside links."""

    holder: Element
    text: str
    linked: int


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each page's ``html``.

    Whitespace within a block is collapsed, and blocks are separated by a blank line. The text is
    empty if the HTML is null or contains no article. Malformed markup is parsed on a best-effort
    basis, and ties go to the earlier container. Rows are processed independently without a shuffle,
    so null and duplicate ids pass through. Other columns are ignored.
    """

    def extract(batch: pa.RecordBatch) -> BatchColumns:
        return {
            "text": [extract_article(html.decode()) for html in batch["html"].tolist()]
        }

    html_df = pages_df.select(
        col("page_id").cast("long"), col("url").cast("string"), to_utf8_bytes("html")
    )
    return map_slices(html_df, extract, "page_id long, url string, text string", "html")


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html.removeprefix("\ufeff"))
    paragraphs = list(_iter_paragraphs(page, _find_boilerplate(page)))
    if not paragraphs:
        return ""
    parents = _map_parent_containers(page)
    link_densities = _compute_link_densities(page, paragraphs)
    scores = _score_containers(paragraphs, parents, link_densities)
    selected = _expand_to_siblings(
        _select_best_container(scores, parents), paragraphs, scores, link_densities
    )
    for element in page.elements:
        is_menu = (
            element.tag in ("div", "ol", "ul")
            and link_densities[element] > MENU_LINK_SHARE
        )
        if element.parent in selected and not is_menu:
            selected.add(element)
    return "\n\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.holder in selected
    )


def _get_name_tokens(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    return {
        token.lower()
        for token in NAME_PART_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", names))
    }


def _find_boilerplate(page: Page) -> set[Element]:
    """Return all boilerplate elements and their descendants."""
    wrappers = set()
    for element in reversed(page.elements):
        if element.tag in ("main", "h1") or element in wrappers:
            wrappers.update((element, element.parent))

    boilerplate, article_elements = set(), set()
    for element in page.elements:
        if element.tag in ARTICLE_TAGS or element.parent in article_elements:
            article_elements.add(element)
        if element.parent in boilerplate or _is_boilerplate(
            element, element in article_elements, element in wrappers
        ):
            boilerplate.add(element)
    return boilerplate


def _is_boilerplate(
    element: Element, in_article: bool, contains_headline: bool
) -> bool:
    tag, attributes = element.tag, element.attributes
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    if tag in ("html", "body"):
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if "style" in attributes and HIDDEN_STYLE_PATTERN.search(attributes["style"]):
        return True
    names = _get_name_tokens(element)
    if tag == "header" or "header" in names or "masthead" in names:
        return not (in_article or names & ARTICLE_NAMES)
    # A form or boilerplate-named element that contains the headline is a layout wrapper; keep it.
    return not contains_headline and (tag == "form" or bool(names & BOILERPLATE_NAMES))


def _iter_paragraphs(page: Page, boilerplate: set[Element]) -> Iterator[Paragraph]:
    for block in page.blocks:
        parts = [
            (element, text)
            for element, text in block.parts
            if element not in boilerplate
        ]
        if block_text := " ".join("".join(text for _, text in parts).split()):
            link_chars = sum(
                len(text.strip()) for element, text in parts if element.in_link
            )
            yield Paragraph(block.holder, block_text, min(link_chars, len(block_text)))


def _compute_link_densities(
    page: Page, paragraphs: list[Paragraph]
) -> dict[Element, float]:
    total_chars, link_chars = Counter(), Counter()
    for paragraph in paragraphs:
        total_chars[paragraph.holder] += len(paragraph.text)
        link_chars[paragraph.holder] += paragraph.linked
    densities = defaultdict(float)
    for element in reversed(page.elements):
        if element in total_chars:
            densities[element] = link_chars[element] / total_chars[element]
            total_chars[element.parent] += total_chars[element]
            link_chars[element.parent] += link_chars[element]
    return densities


def _map_parent_containers(page: Page) -> ContainerMap:
    """Map each non-root element to its nearest ancestor that is a candidate article container."""
    parents = {}
    for element in page.elements[1:]:
        parent = element.parent
        is_container = parent.holder is None and parent.tag not in PARAGRAPH_TAGS
        parents[element] = parent if is_container else parents[parent]
    return parents


def _iter_containers(block: Element, parents: ContainerMap) -> Iterator[Element]:
    """Yield the containers enclosing a block element's text, innermost first."""
    if block.tag not in PARAGRAPH_TAGS:
        yield block
    while block := parents.get(block):
        yield block


def _score_containers(
    paragraphs: list[Paragraph],
    parents: ContainerMap,
    link_densities: dict[Element, float],
) -> dict[Element, float]:
    scores = defaultdict(float)
    for block, text, _ in paragraphs:
        commas = text.count(",") + text.count("，") + text.count("、") + text.count("،")
        paragraph_score = (
            min(len(text) / SHORT_CHARS, 1) + min(len(text) / 100, 3) + commas
        )
        for weight, container in zip(
            ANCESTOR_WEIGHTS, _iter_containers(block, parents)
        ):
            scores[container] += weight * paragraph_score
    for container in scores:
        if container.tag in ARTICLE_TAGS or _get_name_tokens(container) & ARTICLE_NAMES:
            scores[container] += ARTICLE_BONUS
    return {
        container: score * (1 - link_densities[container])
        for container, score in scores.items()
    }


def _select_best_container(
    scores: dict[Element, float], parents: ContainerMap
) -> Element:
    """Return the highest-scoring container, or its enclosing ``<article>`` if it has one."""
    best = max(scores, key=scores.get)
    return next(
        (
            container
            for container in _iter_containers(best, parents)
            if container.tag == "article"
        ),
        best,
    )


def _expand_to_siblings(
    best: Element,
    paragraphs: list[Paragraph],
    scores: dict[Element, float],
    link_densities: dict[Element, float],
) -> set[Element]:
    """Return the best container and any siblings that belong to the same article.

    ``<article>`` and ``<main>`` delimit their content explicitly, so they are only extended with
    siblings that have the same tag and class/id tokens.
    """
    signature = (best.tag, _get_name_tokens(best))
    is_article_tag = best.tag in ARTICLE_TAGS
    min_score = SIBLING_SCORE_RATIO * max(scores.values())
    selected = {best}
    for sibling, score in scores.items():
        if sibling.parent is best.parent and link_densities[sibling] < PROSE_LINK_SHARE:
            same_signature = (sibling.tag, _get_name_tokens(sibling)) == signature
            if (same_signature and signature[1]) or (
                score >= min_score and (same_signature or not is_article_tag)
            ):
                selected.add(sibling)
    for block, text, _ in paragraphs:
        if (
            block.parent is best.parent
            and block.tag in PARAGRAPH_TAGS
            and not is_article_tag
        ):
            is_prose = (
                len(text) >= PROSE_CHARS or text.endswith(".") or block.tag == "h1"
            )
            if is_prose and link_densities[block] < PROSE_LINK_SHARE:
                selected.add(block)
    return selected
