"""Token alignment against whole texts encoded one by one."""

from __future__ import annotations

import hashlib
import os
import tracemalloc

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm import token_alignment
from ledgerlens.llm.text import slices
from ledgerlens.llm.token_alignment import BATCH_BYTES, Aligner

ODD = ["é日\U0001F600x \U00010348 b", " ", "  two  spaces ", "a\r\n b\tc\n", "x▁y", "<|endoftext|> <s>a</s> <0x41>", "a\x00b ½   z  w",
       "the the the", "don't  we'll 12 345", "́ é", "ab" * 3000]


def tokenizers() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def expected(texts: list[str | None]) -> list[tuple]:
    """(n_a, n_b, links, groups) of each text from the ends of all its tokens in bytes."""
    content, model = tokenizers()
    a, b = Tokenizer.from_str(content), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    found = []
    for text in texts:
        x, y = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        tokens = [[a.decode([i]).encode() for i in x], [b.id_to_piece(i).replace("▁", " ").encode() if not b.is_byte(i) else b"?" for i in y]]
        letters = token_alignment._byte_of_letter()
        tokens[0] = [bytes(letters[c] for c in a.id_to_token(i)) for i in x]
        tokens[1] = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else t for i, t in zip(y, tokens[1])]
        if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
            found.append((0, 0, [], ""))
            continue
        ends = [[len(b"".join(t[: n + 1])) for n in range(len(t))] if len(t) < 2000 else None for t in tokens]
        if None in ends:
            ends = [[sum(map(len, t[: n + 1])) for n in range(len(t))] for t in tokens]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            n, m = ends[0].index(end), ends[1].index(end)
            groups.append(f"{','.join(map(str, x[i : n + 1]))}|{','.join(map(str, y[j : m + 1]))}")
            links.append((x[n], y[m]))
            i, j = n + 1, m + 1
        found.append((len(x), len(y), links, ";".join(groups)))
    return found


def test_memory_of_a_batch():
    aligner, batch = Aligner(*tokenizers()), pa.RecordBatch.from_pydict({"text": [" made up words" * 700] * 400})
    tracemalloc.start()
    for part in slices([batch], "text", BATCH_BYTES):
        aligner.texts(part.column("text"))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 50e6
