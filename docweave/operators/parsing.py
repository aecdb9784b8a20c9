"""Parsing landing files into pages and typed elements.

The parser is a pluggable, picklable object run by ``mapInPandas`` over the
file rows (bytes in, the parse struct out); select only the columns it needs
first, since the Python step is opaque to column pruning. A file that cannot
be parsed gets ``error`` set and no document, and never fails the job.

The offline parser reads UTF-8 text and markdown (a form feed ends a page;
'#' lines are titles, '##'+ lines section headers, '-', '*' or numbered
lines list items, other blocks text) and HTML through the standard library
(title and h1 are titles, h2-h6 section headers, p text, li list items;
script, style, nav and footer are skipped). PDFs need a PDF library, which
is not part of this package: they get an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from docweave.functions.blocks import small_blocks
from docweave.sources.parsed import PARSED_CONTENT

PARSED_SCHEMA = ("path string, modification_time timestamp, length bigint, parsed_content "
                 + PARSED_CONTENT.simpleString())

_LIST_ITEM = re.compile(r"^\s*([-*+]|\d+[.)])\s+")


def _text_elements(text: str) -> tuple[list[dict], list[dict]]:
    pages, elements = [], []
    for page_num, page in enumerate(text.replace("\r\n", "\n").split("\f"), start=1):
        pages.append({"page_num": page_num, "text": page})
        for block in re.split(r"\n\s*\n", page):
            block = block.strip()
            if not block:
                continue
            if block.startswith("#"):
                level = len(block) - len(block.lstrip("#"))
                kind = "title" if level == 1 else "section_header"
                first, _, rest = block.partition("\n")
                elements.append({"type": kind, "content": first.lstrip("#").strip(), "page_num": page_num})
                if rest.strip():
                    elements.append({"type": "text", "content": rest.strip(), "page_num": page_num})
            elif _LIST_ITEM.match(block):
                for line in block.split("\n"):
                    if line.strip():
                        elements.append({"type": "list_item", "content": _LIST_ITEM.sub("", line).strip(),
                                         "page_num": page_num})
            else:
                elements.append({"type": "text", "content": block, "page_num": page_num})
    for i, e in enumerate(elements):
        e["element_id"] = i
    return pages, elements


class _HtmlElements(HTMLParser):
    KINDS = {"title": "title", "h1": "title", "h2": "section_header", "h3": "section_header",
             "h4": "section_header", "h5": "section_header", "h6": "section_header",
             "p": "text", "li": "list_item"}
    #: Tags that end the text before them; their own text has no special type.
    BLOCKS = {"div", "section", "article", "main", "aside", "header", "address", "pre", "blockquote", "ul", "ol", "dl",
              "dt", "dd", "figure", "figcaption", "form", "fieldset", "body", "hr"}
    SKIP = {"script", "style", "nav", "footer"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[dict] = []
        self._kind: str | None = None
        self._buf: list[str] = []
        self._skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in self.SKIP:
            self._skip += 1
        elif tag == "table":
            self._flush()
            self._kind = "table"
        elif self._kind == "table":
            # one element per table: a line for each row, bars between its cells
            self._buf.append({"tr": "\n", "td": " | ", "th": " | ", "br": " "}.get(tag, ""))
        elif tag == "br":
            self._buf.append(" ")
        elif tag in self.KINDS or tag in self.BLOCKS:
            self._flush()
            self._kind = self.KINDS.get(tag, "text")

    def handle_endtag(self, tag):
        if tag in self.SKIP:
            self._skip = max(0, self._skip - 1)
        elif tag == "table" or self._kind != "table" and (tag in self.KINDS or tag in self.BLOCKS):
            self._flush()

    def handle_data(self, data):
        if not self._skip:
            self._buf.append(" ".join(data.split("\n")) if self._kind == "table" else data)

    def _flush(self):
        """End the current element; text outside known tags is kept as text."""
        text = "".join(self._buf)
        if self._kind == "table":
            rows = (" ".join(row.split()).removeprefix("| ") for row in text.split("\n"))
            text = "\n".join(row for row in rows if row)
        else:
            text = " ".join(text.split())
        if text:
            self.elements.append({"type": self._kind or "text", "content": text, "page_num": 1})
        self._kind, self._buf = None, []

    def close(self):
        super().close()
        self._flush()


class OfflineParser:
    name = "offline-text-html"

    def parse(self, path: str, content: bytes) -> dict:
        ext = path.rsplit("/", 1)[-1].rsplit(".", 1)[-1].lower() if "." in path.rsplit("/", 1)[-1] else ""
        if not content:
            return {"document": None, "error": "empty file"}
        if ext == "pdf":
            return {"document": None, "error": "no PDF parser installed"}
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError as err:
            return {"document": None, "error": f"undecodable: {err.reason} at byte {err.start}"}
        if ext == "html":
            parser = _HtmlElements()
            parser.feed(text)
            parser.close()
            elements = parser.elements
            for i, e in enumerate(elements):
                e["element_id"] = i
            return {"document": {"pages": [{"page_num": 1, "text": " ".join(
                e["content"] for e in elements)}], "elements": elements}, "error": None}
        pages, elements = _text_elements(text)
        return {"document": {"pages": pages, "elements": elements}, "error": None}


def parse_blocks(batches: Iterator[pd.DataFrame], parser) -> Iterator[tuple[pd.DataFrame, list[dict]]]:
    """The files of a task with their parse structs, from their path and content.

    Each small block is handed on before the next is parsed, as pages and
    elements take several times the memory of the file."""
    for batch in batches:
        for files in small_blocks(batch, batch["content"]):
            parsed = []
            for path, content in zip(files["path"], files["content"]):
                try:
                    parsed.append(parser.parse(path, bytes(content) if content is not None else b""))
                except Exception as err:
                    parsed.append({"document": None, "error": f"{type(err).__name__}: {err}"})
            yield files, parsed


def parse_documents(files: DataFrame, parser=None) -> DataFrame:
    """Parse every file row: (path, modification_time, length, parsed_content)."""
    parser = parser or OfflineParser()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some, parsed in parse_blocks(batches, parser):
            yield pd.DataFrame({"path": some["path"], "modification_time": some["modification_time"],
                                "length": some["length"], "parsed_content": parsed})

    return files.select("path", "modification_time", "length", "content").mapInPandas(run, PARSED_SCHEMA)
