"""Python helpers for page content that Spark's built-ins cannot express.

* ``html_text``: visible text of an HTML fragment, one stripped text node per
  line. Needs a real HTML tokenizer (entities, comments, script and style
  bodies, unclosed tags), so it runs the standard library's ``html.parser``
  over each value.
* ``embedded_documents``: classifies the JSON text of the two embedded page
  scripts and re-serialises it with the last of any duplicate keys kept, so
  Spark's variant parser (which refuses duplicate keys) can read it.

Both are row-wise UDFs: Spark partitions the pages and ships them to Python a
hundred at a time, so a worker needs no more memory for a large partition than
for a small one. An Arrow batch would hold thousands of pages, and Python their
texts, parsed documents and results at once.
"""

from __future__ import annotations

import json
import re
import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with each task, so executors need no installed copy
# of the package to run the helpers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKIPPED_TAGS = frozenset({"script", "style"})


class _VisibleText(HTMLParser):
    """Collects text nodes outside comments, scripts and styles, in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[str] = []
        self._current: list[str] = []
        self._skip_depth = 0

    def _end_node(self) -> None:
        if self._current:
            self.nodes.append("".join(self._current))
            self._current = []

    def handle_starttag(self, tag, attrs):
        self._end_node()
        if tag in SKIPPED_TAGS:
            self._skip_depth += 1

    def handle_startendtag(self, tag, attrs):
        self._end_node()

    def handle_endtag(self, tag):
        self._end_node()
        if tag in SKIPPED_TAGS and self._skip_depth:
            self._skip_depth -= 1

    def handle_data(self, data):
        if not self._skip_depth:
            self._current.append(data)

    def handle_comment(self, data):
        self._end_node()

    def handle_decl(self, decl):
        self._end_node()

    def handle_pi(self, data):
        self._end_node()

    def close(self):
        super().close()
        self._end_node()


def visible_text(html: str | None) -> str | None:
    """Text nodes stripped, empties dropped, joined by newlines; NULL for NULL or ""."""
    if not html:
        return None
    parser = _VisibleText()
    parser.feed(html)
    parser.close()
    return "\n".join(node.strip() for node in parser.nodes if node.strip())


@F.udf(T.StringType(), useArrow=False)
def html_text(html: str | None) -> str | None:
    return visible_text(html)


LONE_SURROGATE = re.compile("[\ud800-\udfff]")

ABSENT, OBJECT, OTHER, MALFORMED = "absent", "object", "other", "malformed"


def classify_json(text: str | None) -> tuple[str, str | None]:
    """(kind, canonical JSON) of a script body; a missing or empty body reads as {}."""
    if text is None or text == "":
        return ABSENT, "{}"
    try:
        value = json.loads(text)
        canonical = json.dumps(value, ensure_ascii=False)
    except (ValueError, RecursionError):  # the latter for JSON nested too deeply
        return MALFORMED, None
    kind = OBJECT if isinstance(value, dict) else OTHER
    # Half of a surrogate pair, as of an emoji cut in two, is no character.
    return kind, LONE_SURROGATE.sub("\ufffd", canonical)


DOCUMENTS_TYPE = T.StructType(
    [
        T.StructField("ld_kind", T.StringType()),
        T.StructField("ld_json", T.StringType()),
        T.StructField("state_kind", T.StringType()),
        T.StructField("state_json", T.StringType()),
    ]
)


@F.udf(DOCUMENTS_TYPE, useArrow=False)
def _documents(ld_text: str | None, state_text: str | None) -> tuple[str | None, ...]:
    return *classify_json(ld_text), *classify_json(state_text)


def embedded_documents(ld_text: Column, state_text: Column) -> Column:
    """struct(ld_kind, ld_json, state_kind, state_json) for two script bodies."""
    return _documents(ld_text, state_text)
