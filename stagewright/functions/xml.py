"""Fields of XML activity documents, read with Spark's native ``from_xml``.

Each document is parsed once into a struct whose schema lists only the wanted paths. Every
element along a path is read as an array, so repeated elements keep document order; a field is
the first value found across all children of the root, in document order. The root's own name is
never checked. Text is not trimmed, entities are decoded and CDATA reads as text; attributes are
ignored. A missing element, or an empty first match, gives null. An element that holds child
elements gives the text before its first child.

Spark's XML reader ignores the case of tags and whatever follows the root element. Documents with a
wanted tag in another case are read with XPath instead, which respects case. A document whose root
does not plainly end it is parsed once more inside a wrapping element, where anything beside a single
root shows. Ordinary documents take neither path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagewright.schemas import LOG_FIELDS

FAILFAST = "FAILFAST"
PERMISSIVE = "PERMISSIVE"
CORRUPT_FIELD = "_corrupt_record"

_BYTE_ORDER_MARK = "\ufeff"
_MISC = r"(?:\s|<!--[\s\S]*?-->|<\?[\s\S]*?\?>)*"
_APART = r"(<!\[CDATA\[[\s\S]*?\]\]>)|<!--[\s\S]*?-->|<\?[\s\S]*?\?>"
_DOCTYPE = r"<!DOCTYPE[^\[>]*(?:\[[\s\S]*?\]\s*)?>"
_PROLOG = rf"^{_MISC}(?:{_DOCTYPE}{_MISC})?"
#: The root's name, unless its tag closes itself.
_ROOT = _PROLOG + r"<([^\s/>!?][^\s/>]*+)(?:[^>]*[^/>])?>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split(path: str) -> list[str]:
    parts = [p for p in path.strip("/").split("/") if p]
    if not parts:
        raise ValueError(f"empty XML path: {path!r}")
    return parts


def _path_tree(paths: Iterable[str]) -> dict:
    tree: dict = {}
    for path in paths:
        node = tree
        parts = _split(path)
        for name in parts[:-1]:
            node = node.setdefault(name, {})
            if node is None:
                raise ValueError(f"path {path!r} descends below a text field")
        node.setdefault(parts[-1], None)
    return tree


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(tree: dict, top: bool = True) -> str:
    fields = []
    for name, sub in tree.items():
        inner = "string" if sub is None else f"struct<{_ddl(sub, top=False)}>"
        sep = " " if top else ": "
        fields.append(f"{_quote(name)}{sep}array<{inner}>")
    return ", ".join(fields)


def paths_schema(paths: Iterable[str], with_corrupt: bool = False) -> str:
    """DDL schema reading each path below the root as nested arrays."""
    ddl = _ddl(_path_tree(paths))
    if with_corrupt:
        ddl += f", {CORRUPT_FIELD} string"
    return ddl


def _document(xml: Column | str) -> Column:
    """The document without a leading byte-order mark."""
    return F.ltrim(_col(xml), F.lit(_BYTE_ORDER_MARK))


def has_single_root(xml: Column | str) -> Column:
    """False when something other than comments, instructions or whitespace stands beside the root element.

    The usual document ends with the only closing tag of its root's name. Others are parsed inside a
    wrapping element that lists its child elements and text.
    """
    x = _document(xml)
    trimmed = F.btrim(x, F.lit(" \t\n\r"))
    closing = F.concat(F.lit("</"), F.regexp_extract(x, _ROOT, 1), F.lit(">"))
    padded_tag = x.contains(" >") | x.contains("\n>") | x.contains("\t>") | x.contains("\r>")
    plain = (
        (F.length(closing) > 3)
        & (F.position(closing, trimmed) == F.length(trimmed) - F.length(closing) + 1)
        & ~padded_tag
    )
    wrapped = F.from_xml(
        F.concat(F.lit("<w>"), F.regexp_replace(x, _PROLOG, ""), F.lit("</w>")),
        f"xs_any array<string>, _VALUE string, {CORRUPT_FIELD} string",
        {"mode": PERMISSIVE, "columnNameOfCorruptRecord": CORRUPT_FIELD},
    )
    alone = F.transform(
        F.array(wrapped),
        lambda w: w[CORRUPT_FIELD].isNull()
        & (F.coalesce(F.size(w["xs_any"]), F.lit(0)) == 1)
        & (F.btrim(F.coalesce(w["_VALUE"], F.lit("")), F.lit(" \t\n\r")) == ""),
    )
    return F.when(plain, F.lit(True)).otherwise(F.get(alone, 0))


def parse_paths(xml: Column | str, paths: Iterable[str], mode: str = FAILFAST) -> Column:
    """Parse each document once into a struct holding the given paths.

    FAILFAST raises on a malformed document (including content after the root). PERMISSIVE keeps
    going and fills ``_corrupt_record`` with the raw text of a malformed document.
    """
    paths = list(paths)
    x = _document(xml)
    options = {"mode": mode, "ignoreSurroundingSpaces": "false"}
    if mode == PERMISSIVE:
        options["columnNameOfCorruptRecord"] = CORRUPT_FIELD
        parsed = F.from_xml(x, paths_schema(paths, with_corrupt=True), options)
        return _permissive(_col(xml), parsed)
    parsed = F.from_xml(x, paths_schema(paths), options)
    return F.when(
        x.isNotNull() & ~has_single_root(x),
        F.raise_error(F.lit("malformed XML document: content after the root element")),
    ).otherwise(parsed)


def _permissive(x: Column, parsed: Column) -> Column:
    # Content after the root is malformed too; mark it the way the parser marks the rest.
    bad_tail = x.isNotNull() & ~has_single_root(x)
    return parsed.withField(
        CORRUPT_FIELD, F.when(bad_tail | parsed.getField(CORRUPT_FIELD).isNotNull(), x)
    )


def is_malformed(parsed: Column) -> Column:
    """For a PERMISSIVE parse: true when the document was not well-formed XML."""
    return parsed.getField(CORRUPT_FIELD).isNotNull()


def _first_below(struct_col: Column, parts: Sequence[str]) -> Column:
    # Reading a field through an array of structs gives the array of its values; dropping the
    # children that lack the element and flattening keeps document order.
    arr = struct_col.getField(parts[0])
    for name in parts[1:]:
        arr = F.flatten(F.array_compact(arr.getField(name)))
    return F.nullif(F.get(arr, 0), F.lit(""))


def _text_before_child(xml: Column, parts: Sequence[str]) -> Column:
    # XPath over the document: the first element at the path, then its text that no child element
    # precedes. Comments and instructions would part that text; they go first, unless inside CDATA.
    steps = "/".join(parts)
    expr = f"(/*/{steps})[1]/text()[not(preceding-sibling::*)]"
    whole = F.regexp_replace(_document(xml), _APART, "$1")
    return F.nullif(F.xpath_string(whole, F.lit(expr)), F.lit(""))


def in_other_case(xml: Column | str, paths: Iterable[str]) -> Column:
    """True when the document has a tag that differs from one on ``paths`` only by case."""
    names = "|".join(re.escape(p) for p in dict.fromkeys(p for path in paths for p in _split(path)))
    return _col(xml).rlike(rf"(?i)<(?!(?-i:{names})[\s/>])(?:{names})[\s/>]")


def first_text(parsed: Column, path: str, xml: Column | str | None = None, other_case: Column | None = None) -> Column:
    """Text of the first element at ``path`` below the root of a parsed document, or null.

    Spark's XML reader gives the inner markup of an element that holds child elements. When
    the raw document ``xml`` is given, such a value (it contains '<') is replaced by the text
    before the first child, read with XPath, and so is the value of a document that has the path's
    tags in another case; only those rare rows pay for a second parse. Readers of many paths compute
    that test once, with ``in_other_case``, and pass it as ``other_case``.
    """
    parts = _split(path)
    value = _first_below(parsed, parts)
    if xml is None:
        return value
    again = (in_other_case(xml, [path]) if other_case is None else other_case) | value.contains("<")
    return F.when(again, _text_before_child(_col(xml), parts)).otherwise(value)


def xml_first_text(xml: Column | str, path: str, mode: str = FAILFAST) -> Column:
    """Text of the first element at ``path`` (relative to the root) of each XML document.

    A single expression: Spark may evaluate the parse more than once. Over a DataFrame, parse in
    a projection of its own (``operators.logs.first_text_of``) so each document is parsed once.
    """
    return first_text(parse_paths(xml, [path], mode), path, xml)


def log_paths() -> list[str]:
    return [f"log/{element}" for _, element in LOG_FIELDS]


def parse_log(xml: Column | str, mode: str = FAILFAST) -> Column:
    """Parse an activity document once, keeping the six log paths."""
    return parse_paths(xml, log_paths(), mode)


def log_info(parsed: Column, xml: Column | str | None = None, other_case: Column | None = None) -> Column:
    """Struct of the six log fields (all text) from a parsed activity document."""
    return F.struct(
        *[first_text(parsed, f"log/{element}", xml, other_case).alias(name) for name, element in LOG_FIELDS]
    )


def xml_to_struct(xml: Column | str, mode: str = FAILFAST) -> Column:
    """Parse each activity document into struct<log_date, device, location, os, ip, phone_number>.

    A null document gives a struct of nulls. A single expression: over a DataFrame, use
    ``operators.logs.with_log_info``, which parses each document once.
    """
    return log_info(parse_log(xml, mode), xml)
