"""Parse SPDX license expressions (shunting-yard algorithm) and evaluate their restrictiveness."""

import re
from collections.abc import Iterable
from enum import IntEnum
from typing import NamedTuple


class Restrictiveness(IntEnum):
    """License categories, ordered from most to least restrictive."""

    PROPRIETARY = 0
    UNKNOWN = 1
    RESTRICTED = 2
    COPYLEFT = 3
    WEAK_COPYLEFT = 4
    PERMISSIVE = 5
    PUBLIC_DOMAIN = 6


# License families, keyed by SPDX identifier prefix.
LICENSE_FAMILIES = {
    "0bsd": Restrictiveness.PERMISSIVE,
    "agpl": Restrictiveness.COPYLEFT,
    "apache": Restrictiveness.PERMISSIVE,
    "bsd": Restrictiveness.PERMISSIVE,
    "bsl": Restrictiveness.PERMISSIVE,
    "busl": Restrictiveness.RESTRICTED,
    "cc-by": Restrictiveness.PERMISSIVE,
    "cc-by-nc": Restrictiveness.RESTRICTED,
    "cc-by-nd": Restrictiveness.RESTRICTED,
    "cc-by-sa": Restrictiveness.COPYLEFT,
    "cc0": Restrictiveness.PUBLIC_DOMAIN,
    "cddl": Restrictiveness.WEAK_COPYLEFT,
    "epl": Restrictiveness.WEAK_COPYLEFT,
    "eupl": Restrictiveness.COPYLEFT,
    "gfdl": Restrictiveness.COPYLEFT,
    "gpl": Restrictiveness.COPYLEFT,
    "isc": Restrictiveness.PERMISSIVE,
    "lgpl": Restrictiveness.WEAK_COPYLEFT,
    "mit": Restrictiveness.PERMISSIVE,
    "mpl": Restrictiveness.WEAK_COPYLEFT,
    "proprietary": Restrictiveness.PROPRIETARY,
    "unlicense": Restrictiveness.PUBLIC_DOMAIN,
    "zlib": Restrictiveness.PERMISSIVE,
}
FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(LICENSE_FAMILIES, key=len, reverse=True))})(?![a-uw-z])"
)

PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
ATOM_PRECEDENCE = max(PRECEDENCE.values()) + 1
TOKEN_PATTERN = re.compile(r"[()]|[^\s()]+")
IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9.:-]*\+?")


class MalformedExpressionError(ValueError):
    """Raised when the text is not a valid license expression."""


class LicenseEvaluation(NamedTuple):
    """An expression without redundant parentheses, its restrictiveness and its license families."""

    text: str
    terms: Restrictiveness
    families: frozenset[str]
    precedence: int = ATOM_PRECEDENCE


def to_postfix(expression: str) -> list[str]:
    """Convert an infix expression to postfix tokens. Operator precedence is WITH > AND > OR."""
    output, operator_stack = [], []
    expects_operand = True
    for token in TOKEN_PATTERN.findall(expression):
        operator = token.upper()
        if expects_operand == (operator in PRECEDENCE or token == ")"):
            raise MalformedExpressionError(f"{token} is out of place")
        if operator in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[operator]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(operator)
        elif token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise MalformedExpressionError("a bracket closes that was not opened")
            operator_stack.pop()
        elif IDENTIFIER_PATTERN.fullmatch(token):
            output.append(token)
        else:
            raise MalformedExpressionError(f"{token} is no identifier")
        expects_operand = operator in PRECEDENCE or token == "("
    if expects_operand or "(" in operator_stack:
        raise MalformedExpressionError("the expression ends too early")
    return output + operator_stack[::-1]


def evaluate(postfix: Iterable[str]) -> LicenseEvaluation:
    """Evaluate a postfix license expression.

    AND takes the more restrictive operand's terms and OR the less restrictive. A WITH exception
    downgrades copyleft to weak copyleft.
    """
    stack: list[LicenseEvaluation] = []
    for token in postfix:
        if token in PRECEDENCE:
            right = stack.pop()
            stack.append(combine(token, stack.pop(), right))
        else:
            stack.append(evaluate_identifier(token))
    return stack.pop()


def evaluate_identifier(identifier: str) -> LicenseEvaluation:
    """Evaluate a single license identifier. Unrecognized identifiers get the family ``other``."""
    family_match = FAMILY_PATTERN.match(identifier.lower())
    family = family_match[1] if family_match else "other"
    return LicenseEvaluation(
        identifier,
        LICENSE_FAMILIES.get(family, Restrictiveness.UNKNOWN),
        frozenset([family]),
    )


def combine(
    operator: str, left: LicenseEvaluation, right: LicenseEvaluation
) -> LicenseEvaluation:
    """Combine two evaluations with AND, OR or WITH."""
    precedence = PRECEDENCE[operator]
    operands = (
        f"({operand.text})" if operand.precedence < precedence else operand.text
        for operand in (left, right)
    )
    text = f" {operator} ".join(operands)
    if operator != "WITH":
        select_terms = min if operator == "AND" else max
        return LicenseEvaluation(
            text,
            select_terms(left.terms, right.terms),
            left.families | right.families,
            precedence,
        )
    if left.precedence != ATOM_PRECEDENCE or right.precedence != ATOM_PRECEDENCE:
        raise MalformedExpressionError("WITH joins one licence and one exception")
    terms = (
        Restrictiveness.WEAK_COPYLEFT
        if left.terms == Restrictiveness.COPYLEFT
        else left.terms
    )
    return LicenseEvaluation(text, terms, left.families, precedence)
