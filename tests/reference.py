"""Plain-Python statements of the document rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET

ROOTS = {"readings": "miv", "descriptions": "mivconfig"}
ALWAYS_ARRAYS = {"meetpunt", "meetdata"}
STAMPED = re.compile(r"^raw/(readings|descriptions)/(?:.*/)?(readings|descriptions)_([0-9]{12})\.json\.gz$")


def element_to_json(el: ET.Element):
    if not el.attrib and len(el) == 0:
        return el.text or ""
    out = {f"@{k}": v for k, v in el.attrib.items()}
    children: dict[str, list] = {}
    for child in el:
        children.setdefault(child.tag, []).append(element_to_json(child))
    for tag, items in children.items():
        out[tag] = items if (tag in ALWAYS_ARRAYS or len(items) > 1) else items[0]
    return out


def poll_document(feed: str, status: int, body: str | None):
    """The archived JSON object of a poll, or None when the poll failed."""
    if status != 200 or body is None:
        return None
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return None
    if root.tag != ROOTS[feed]:
        return None
    return {root.tag: element_to_json(root)}


def stamp(path: str) -> dt.datetime | None:
    m = STAMPED.match(path)
    if not m or m.group(1) != m.group(2):
        return None
    try:
        return dt.datetime.strptime(m.group(3), "%Y%m%d%H%M")
    except ValueError:
        return None


def as_list(value):
    if isinstance(value, list):
        return value
    if isinstance(value, dict):
        return [value]
    return []


def iso(text):
    if not isinstance(text, str):
        return None
    try:
        moment = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if moment.tzinfo is None:
        return moment
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None)


def whole(text):
    try:
        return int(text.strip())
    except (AttributeError, ValueError):
        return None


def decimal(text):
    try:
        value = float(text.strip())
    except (AttributeError, ValueError):
        return None
    return value


def text(obj, name):
    value = obj.get(name) if isinstance(obj, dict) else None
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def load(value: str):
    try:
        doc = json.loads(value)
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None
