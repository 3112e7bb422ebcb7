"""Count tokens of whole texts under a byte-level BPE file, returning lengths only.

The file is one of the ``tokenizers`` library with byte-level pre-tokenisation. Its vocabulary
runs in ``tiktoken``, which counts the same tokens several times faster. Texts reach the encoder
in slices balanced by bytes; a long text is cut where a word ends and a space follows. The
pre-tokeniser never joins characters over such a place, so the parts' counts add up.
"""

from __future__ import annotations

import functools
import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steward.llm.batches import map_texts
from steward.llm.byte_pairs import byte_symbols, load_pairs, parts, share_file

#: How byte-level pre-tokenisation splits text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONGEST_PART = 1 << 18


@functools.lru_cache(maxsize=2)
def load_encoder(file_text: str):
    """The encoder of a ``tokenizers`` file, given its text; fails if the file isn't plain byte-level BPE."""
    import tiktoken

    spec = json.loads(file_text)
    before = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError("token counts need a byte-level BPE file without normaliser or prefix space")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("from-file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def count(file_text: str, text: str) -> int:
    """Tokens of one whole text.

    A stretch that is long and has no safe boundary, such as a million spaces, overflows the fast
    encoder's stack; it is cut at the vocabulary's own boundaries instead.
    """
    encoder = load_encoder(file_text)
    return sum(len(encoder.encode_to_numpy(p, allowed_special="all")) if len(p) <= LONGEST_PART
               else int(load_pairs(file_text).encode([p])[1].sum()) for p in parts(text))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token counts of every document: ``(doc_id, n_bytes, n_tokens)``, bytes in UTF-8.

    ``tokenizer_file`` is read on the driver. Special strings inside a text count as one token each,
    the ``tokenizers`` library's default; none are added. A NULL or empty text has 0 bytes and 0
    tokens. Repeated rows are counted each time; other columns of ``docs`` are ignored.
    """
    model = share_file(docs, tokenizer_file)

    def work(part: pa.RecordBatch) -> dict:
        return {"n_bytes": part.column("size"),
                "n_tokens": [count(model.value, t) if t else 0 for t in part.column("text").to_pylist()]}

    return map_texts(docs, work, "n_bytes long, n_tokens long", size=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
