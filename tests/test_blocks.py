import pandas as pd

from docweave.functions import blocks
from docweave.operators import chunking, parsing


class CountingParser:
    def __init__(self):
        self.parsed = 0

    def parse(self, path, content):
        self.parsed += 1
        return {"document": None, "error": path}


def test_files_are_handed_on_before_all_are_parsed():
    parser = CountingParser()
    files = pd.DataFrame({"path": [f"/kb/{i}.txt" for i in range(100)], "content": [b"x" * (blocks.BLOCK_SIZE // 10)] * 100})
    found = parsing.parse_blocks(iter([files]), parser)
    first, _ = next(found)
    assert parser.parsed == len(first) <= 10
    assert len(first) + sum(len(rows) for rows, _ in found) == 100


def test_blocks_keep_all_rows_in_order():
    texts = pd.Series(["a" * blocks.BLOCK_SIZE, None, "", "b", "c" * (3 * blocks.BLOCK_SIZE), "d"])
    found = list(blocks.small_blocks(texts, texts))
    assert len(found) > 1
    assert pd.concat(found).equals(texts)
    assert sum(len(b) for b in blocks.small_blocks(texts[:0], texts[:0])) == 0


def test_texts_of_several_blocks_are_split_beside_their_keys(spark):
    rows = [(str(i), chr(97 + i % 26) * 300_000) for i in range(20)]
    docs = spark.createDataFrame(rows, "path string, text string").coalesce(1)
    chunks = chunking.chunk_documents(docs, size=100_000, overlap=0).collect()
    assert len(chunks) == 60
    assert all(c.chunk == chr(97 + int(c.path) % 26) * 100_000 for c in chunks)
