"""What Python workers keep of the memory that a step used."""

from __future__ import annotations

import subprocess
import sys

import pytest

#: Runs in a process of its own, as a worker does.  The words are made up for the test.
_BLOCK = """
import re
import numpy as np
import pyarrow as pa
from ridelake.llm import phrase_dedup

def held():
    with open("/proc/self/smaps_rollup") as lines:
        return int(re.search(r"Pss_Anon:\\s+(\\d+)", lines.read())[1]) >> 10

words = np.random.default_rng(5).integers(0, 50_000, (3000, 250)).astype(str)
texts = [" ".join(row) for row in words]
rows = pa.StructArray.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
docs = pa.table({"row": rows})
before = held()
phrases = phrase_dedup._block_phrases((0,), docs, 20, 10)
found = phrase_dedup._repeated_candidates((0,), docs, phrases.slice(0, 5000), 20, 10)
kept = phrase_dedup._strip(docs, found, 20)
assert kept.num_rows == len(texts)
print(held() - before)
"""


@pytest.mark.skipif(sys.platform != "linux", reason="reads the process's memory from /proc")
def test_a_block_leaves_little_memory_behind():
    ran = subprocess.run([sys.executable, "-c", _BLOCK], capture_output=True, text=True, check=True)
    assert int(ran.stdout) < 60
