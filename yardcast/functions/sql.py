"""Literals and small building blocks for SQL expressions."""

from collections.abc import Iterable, Mapping

SqlExpr = str
NamedExprs = Mapping[str, SqlExpr]


def double_literal(value: float) -> SqlExpr:
    """A double literal; a bare ``1.5`` would be a decimal."""
    return f"{float(value)!r}D"


def quoted(value: str) -> SqlExpr:
    """A string literal, safe from escapes and from the parser's ``${...}`` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def array_of(items: Iterable[SqlExpr]) -> SqlExpr:
    """An array of the given expressions."""
    return f"array({', '.join(items)})"


def is_in(text: SqlExpr, values: Iterable[str]) -> SqlExpr:
    """Whether the text is exactly one of the values."""
    return f"{text} IN ({', '.join(map(quoted, values))})"


def is_true(condition: SqlExpr) -> SqlExpr:
    """The condition as a boolean that is false, not null, when an operand is missing."""
    return f"coalesce({condition}, false)"


def indicator(condition: SqlExpr) -> SqlExpr:
    """1 where the condition is true, 0 where it is false or unknown."""
    return f"if({condition}, 1, 0)"


def value_if(condition: SqlExpr, value: SqlExpr) -> SqlExpr:
    """The value where the condition is true, else null."""
    return f"if({condition}, {value}, NULL)"


def to_select_exprs(formulas: NamedExprs) -> list[SqlExpr]:
    """The formulas as a select list."""
    return [f"{formula} AS `{name}`" for name, formula in formulas.items()]
