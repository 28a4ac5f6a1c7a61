"""XML snapshots as JSON text.

Spark's XML reader needs a declared layout, which drops elements it does not list, or
guesses types, which turns ``007`` into 7.  Feeds may add elements at any time and every
leaf must stay text, so documents go through Python's streaming XML parser instead.
"""

from __future__ import annotations

import json
from xml.parsers import expat

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements that are arrays in the archive even when a document holds only one.
ALWAYS_ARRAYS = ("meetpunt", "meetdata")


class _Element:
    """An open element: its members as JSON texts by name, and its own text."""

    def __init__(self, attributes: dict[str, str]):
        self.attributes = {f"@{name}": json.dumps(value) for name, value in attributes.items()}
        self.children: dict[str, list[str]] = {}
        self.text: list[str] = []

    def to_json(self) -> str:
        text = "".join(self.text)
        if not self.attributes and not self.children:
            return json.dumps(text)
        members = dict(self.attributes)
        for name, values in self.children.items():
            single = len(values) == 1 and name not in ALWAYS_ARRAYS
            members[name] = values[0] if single else f"[{','.join(values)}]"
        if text.strip():
            members["#text"] = json.dumps(text)
        return "{" + ",".join(f"{json.dumps(name)}:{value}" for name, value in members.items()) + "}"


def document_json(body: str | None, root: str | None) -> str | None:
    """The JSON object ``{root: element}`` of an XML text; None when the text is not
    well formed or its root element has another name.

    Attributes become members named ``@name``, repeated children arrays in document order,
    and an element with only text that text.  Text beside attributes or children is kept
    under ``#text``.
    """
    if body is None or root is None:
        return None
    top = _Element({})
    open_elements = [top]

    def close(name: str) -> None:
        element = open_elements.pop()
        open_elements[-1].children.setdefault(name, []).append(element.to_json())

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = lambda _, attributes: open_elements.append(_Element(attributes))
    parser.EndElementHandler = close
    parser.CharacterDataHandler = lambda text: open_elements[-1].text.append(text)
    try:
        parser.Parse(body, True)
    except (expat.ExpatError, UnicodeEncodeError):
        return None
    if root not in top.children:
        return None
    return f"{{{json.dumps(root)}:{top.children[root][0]}}}"


@F.pandas_udf(StringType())
def xml_to_json(body: pd.Series, root: pd.Series) -> pd.Series:
    """Column form of :func:`document_json`."""
    return pd.Series([document_json(b, r) for b, r in zip(body, root)], dtype=object)
