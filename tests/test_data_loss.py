"""Nothing is lost silently: page text, embedding batches, unreadable tables."""

import pytest

from docweave.operators.parsing import OfflineParser
from docweave.sources.versioned import VersionedTable


def test_html_text_outside_known_tags_is_kept():
    # a page made up for the test
    page = b"""<body>loose <b>words</b><div>in a div</div><p>para</p>tail<table><tr><th>a</th><th>b</th></tr>
    <tr><td>1</td><td><p>2</p></td></tr></table><pre>code</pre><script>no()</script></body>"""
    elements = OfflineParser().parse("x/page.html", page)["document"]["elements"]
    assert [(e["type"], e["content"]) for e in elements] == [
        ("text", "loose words"), ("text", "in a div"), ("text", "para"), ("text", "tail"), ("table", "a | b\n1 | 2"),
        ("text", "code")]


class RefusesOneText:
    def embed_documents(self, texts):
        if "bad" in texts:
            raise ValueError("refused")
        return [[float(len(t))] for t in texts]


def test_unreadable_commits_raise_and_missing_ones_do_not(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "table"), ["k"], "k int")
    assert table.versions(spark) == []
    commits = tmp_path / "table" / "_commits"
    commits.mkdir(parents=True)
    (commits / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        table.versions(spark)
