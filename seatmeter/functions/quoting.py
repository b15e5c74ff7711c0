"""Helpers for safely quoting SQL identifiers and string literals."""


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Dollar signs are also escaped so Spark won't expand ``${variables}``."""
    return (
        "'" + text.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\044") + "'"
    )
