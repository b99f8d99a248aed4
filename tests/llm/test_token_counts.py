from __future__ import annotations

import os
import random
from types import SimpleNamespace

import pytest

from clickmart.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(6)
    pieces = ["the", " of", "  ", "\n", "\n\n ", "don't", "'s", "é", "Ünd", "12", "_a_", "...", "!?", "\t", "rareword", "x" * 40]
    odd = [*pieces, "<|endoftext|>", "中文", "😀", " ", "\x85", "\x1c", "²", "½", "ª", "ͅ", "٣"]
    return ["".join(rng.choice(p) for _ in range(rng.randrange(0, 40))) for p in (pieces, odd) for _ in range(300)]


def test_every_prefix_equals_the_library(path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    counter = TokenCounter(path)
    twice = "!<|endoftext|> <|endoftext|><|endoftext|>  <|endoftext|>s"
    for text in [*texts(), "x" * 300, "aB3+/" * 80, " " * 300, "\n \u3000 \n", twice, "中文字" * 40, "don't'll've ''s"]:
        found = counter.count_prefixes(text, *counter.pieces(text))
        expected = [len(e.ids) for e in library.encode_batch([text[: k + 1] for k in range(len(text))], add_special_tokens=False)]
        assert found.tolist() == expected, text


def test_texts_in_any_script_fit_a_budget(make_docs, path):
    rows = [(1, "the " * 30 + "中文 слово 😀\u00a0"), (2, "слово и ещё " * 20), (3, "the of!<|endoftext|> the" * 10)]
    for r, (_, text) in zip(count_tokens(make_docs(rows), path, budget=20).orderBy("doc_id").collect(), rows, strict=True):
        assert len(r.counts) == len(text) and r.counts[-1] == r.n_tokens > 20
        assert r.fits > 0 and r.counts[r.fits - 1] <= 20


def test_rows(make_docs, path):
    rows = [*enumerate(texts()[:50]), (60, None), (61, ""), (3, "the"), (None, "the"), (62, "the of " * 50000)]
    got = count_tokens(make_docs(rows), path, budget=10).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert (by_id[60].n_tokens, by_id[61].n_bytes, by_id[None].n_tokens) == (0, 0, 1)
    assert by_id[62].n_tokens == by_id[62].counts[-1] and by_id[62].fits == len("the of the of the of the of the of")
    assert count_tokens(make_docs([]), path).collect() == []


def test_no_text_is_encoded_as_a_whole(path, monkeypatch):
    counter = TokenCounter(path)
    monkeypatch.setattr(counter, "tokenizer", SimpleNamespace(pre_tokenizer=counter.tokenizer.pre_tokenizer))
    pieces, ends, counts = counter.pieces("слово 😀 中文<|endoftext|> the")
    assert "".join(pieces) == "слово 😀 中文<|endoftext|> the" and ends[-1] == 27 and counts[-1] - counts[-3] == 2


def test_prefix_counts_need_no_conversion(path):
    counter = TokenCounter(path)
    assert {str(counter.count_prefixes(t, *counter.pieces(t)).dtype) for t in ("", "the of", "слово<|endoftext|>")} == {"int32"}
