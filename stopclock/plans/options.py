"""Parsing of keyword options for the built-in queries."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from types import NoneType
from typing import Annotated, Any, get_args, get_origin

# Marks an option whose default only applies to the guide's example network. The CLI ignores such
# defaults: it requires an explicit value, or passes None if the type allows it.
type Example[T] = Annotated[T, "example"]


class BadOption(ValueError):
    """Raised when an option is unknown, missing or cannot be parsed."""


def parse_options(query: Callable, raw_options: Mapping[str, str]) -> dict[str, Any]:
    """Parse option strings into keyword arguments using the query's type annotations."""
    parameters = inspect.signature(query).parameters.values()
    option_types = {
        p.name: p.annotation for p in parameters if p.kind is p.KEYWORD_ONLY
    }
    if unknown_names := raw_options.keys() - option_types.keys():
        raise BadOption(
            f"{query.__name__} takes {sorted(option_types)}, not {sorted(unknown_names)}"
        )

    options = {}
    for name, option_type in option_types.items():
        if is_example := get_origin(option_type) is Example:
            (option_type,) = get_args(option_type)
        option_type, *other_types = get_args(option_type) or [option_type]
        if name in raw_options:
            options[name] = _parse_option(name, option_type, raw_options[name])
        elif is_example and NoneType in other_types:
            options[name] = None
        elif is_example:
            raise BadOption(
                f"{query.__name__} needs the option {name}={option_type.__name__.upper()}"
            )
    return options


def _parse_option(name: str, option_type: type, raw_value: str) -> Any:
    try:
        return (
            date.fromisoformat(raw_value)
            if option_type is date
            else option_type(raw_value)
        )
    except ValueError as error:
        raise BadOption(f"{name}: {error}") from error
