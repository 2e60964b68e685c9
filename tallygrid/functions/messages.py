"""Message texts and inline keyboards as column expressions."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pyspark.sql import Column
from pyspark.sql import functions as F


def render(template: str, **values: Column | str) -> Column:
    """Fill ``{name}`` placeholders of a text template with column values.

    The template is split once on the driver into literal pieces and
    placeholders, and the text is built with ``concat`` in generated code.
    Values are inserted verbatim: no trimming, and ``%``, braces, quotes and
    line breaks in the data are kept. ``concat`` returns NULL for a NULL value,
    so route NULLs to another template first. Write ``{{`` and ``}}`` for
    literal braces in the template.
    """
    parts: list[Column] = []
    for literal, field, spec, conversion in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is None:
            continue
        if spec or conversion:
            raise ValueError(f"placeholder {{{field}}} takes no format spec or conversion")
        if field not in values:
            raise KeyError(f"template needs a value for {field!r}")
        value = values[field]
        parts.append((F.col(value) if isinstance(value, str) else value).cast("string"))
    if not parts:
        return F.lit("")
    return F.concat(*parts)


def buttons(rows: Sequence[Sequence[tuple[str, str]]]) -> Column:
    """An inline keyboard: rows of ``(text, callback_data)`` buttons.

    The result is ``array<array<struct<text, callback_data>>>``; pass it to
    ``to_json`` inside a struct for the wire format of a chat API.
    """
    return F.array(
        *[
            F.array(
                *[
                    F.struct(F.lit(text).alias("text"), F.lit(data).alias("callback_data"))
                    for text, data in row
                ]
            )
            for row in rows
        ]
    )


@dataclass(frozen=True)
class MessageRule:
    """One kind of message: used for rows where ``when`` holds (``None``: all remaining rows).

    ``template`` may name input columns in ``{braces}``; ``buttons`` are rows
    of ``(text, callback_data)``.
    """

    variant: str
    when: Column | None
    template: str
    buttons: Sequence[Sequence[tuple[str, str]]]


def _placeholders(template: str) -> list[str]:
    return [field for _, field, _, _ in string.Formatter().parse(template) if field]


def build_messages(df: DataFrame, recipient: str, rules: Sequence[MessageRule]) -> DataFrame:
    """One message per input row: ``recipient``, ``variant``, ``text`` and ``buttons``.

    Rules are tried in order and the first whose condition holds decides the
    row's variant, text and buttons; a rule without a condition catches all
    remaining rows (rows no rule matches get NULLs). Everything is one
    projection of ``CASE WHEN`` expressions in generated code, so no row is
    dropped and no Python runs per row.
    """

    def choose(pick) -> Column:
        chosen = None
        for rule in rules:
            value = pick(rule)
            if rule.when is None:
                return value if chosen is None else chosen.otherwise(value)
            chosen = F.when(rule.when, value) if chosen is None else chosen.when(rule.when, value)
        return chosen

    def text(rule: MessageRule) -> Column:
        return render(rule.template, **{name: F.col(name) for name in _placeholders(rule.template)})

    return df.select(
        F.col(recipient).alias("recipient"),
        choose(lambda rule: F.lit(rule.variant)).alias("variant"),
        choose(text).alias("text"),
        choose(lambda rule: buttons(rule.buttons)).alias("buttons"),
    )
