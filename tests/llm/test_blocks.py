"""Tests for partitioning documents into blocks."""

import numpy as np
import pytest

from deskcast.llm.blocks import BlockPartitionedCorpus
from tests.llm.support import make_documents_df, make_random_text


@pytest.mark.parametrize(
    "rows",
    [
        [(None, make_random_text(20, n)) for n in range(900)],
        [(7, make_random_text(20, n)) for n in range(900)],
        [(n, make_random_text(20, 0)) for n in range(900)],
    ],
    ids=["null ids", "one id", "one text"],
)
def test_skewed_id_or_text_is_spread_across_blocks(spark, rows):
    def build_requests(block):
        return np.zeros(1, int), np.zeros(1, np.uint8)

    def count_block_rows(block):
        return {"block_rows": np.full(len(block.ids), len(block.ids))}

    blocks = BlockPartitionedCorpus(
        make_documents_df(spark, rows), "doc_id", "text", block_bytes=8000
    )
    responses = blocks.exchange(build_requests, lambda payloads: payloads)
    sizes = [
        row.block_rows
        for row in blocks.finish(
            count_block_rows, "block_rows long", responses
        ).collect()
    ]
    assert len(sizes) == 900 and max(sizes) < 90
