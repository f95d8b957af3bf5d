"""Token counts against whole texts encoded by the library itself."""

from __future__ import annotations

import os
import random

from bidwatch.llm.tokens import token_counts

TEXTS = [
    None, "", " ", "a", "don't we'll  I'm", "x  y\n\n z \t", "1234 56.7%", "Ünïcödé straße 漢字かな 한글 עברית", "a b  c\x1c d\x85e",
    "before<|endoftext|> after !<|endoftext|><|endoftext|>", "👩‍👩‍👧 🎉🎉", "éa", "²½Ⅷ x²", "'S 'LL 's's", "w" * 5000, "\r\n\r\n  ", "​ ﻿",
]


def test_counts_at_every_prefix(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    signs = "aA é'sd1.,!?\n\t  <|>漢"
    texts = TEXTS + ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for r in token_counts(docs, path, budget=7, prefixes=True).collect():
        text = texts[r.doc_id] or ""
        whole = len(library.encode(text, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), whole), text
        for end, tokens in list(zip(r.ends, r.tokens, strict=True))[:40]:
            assert len(library.encode(text[:end], add_special_tokens=False)) == tokens, (text, end)
        fits = [0, *(e for e, t in zip(r.ends, r.tokens, strict=True) if t <= 7)]
        assert r.fitting_chars in fits[-2:]


def test_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
