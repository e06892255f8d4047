"""Piece encoding, periodic runs and token alignment against libraries and brute force."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cairn.llm import alignment, piece_encoding, word_runs
from cairn.llm.byte_bpe import VOCABULARY, ByteBpe
from cairn.llm.piece_bpe import MODEL, NORMALISER, PieceBpe, _fields
from tests.llm.test_operators import SCHEMA, odd_texts, prose


@pytest.fixture(scope="module")
def texts():
    """Odd texts, and made-up ones that say words again and again."""
    draw = random.Random(5)
    odd = ["▁literal ▁▁ marks▁", "  spaces   here  ", "<s> a </s> <0x41>", "龘 𐍈 é é", "x " * 40, "a b c " * 9 + "a b"]
    for _ in range(40):
        unit = [draw.choice("abcd") for _ in range(draw.randint(1, 30))]
        odd.append(" ".join([*(unit * 9)[: draw.randint(20, 200)], *draw.choices("ab", k=30)]))
    return odd_texts() + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, None, None, 1, "k", 2, 3) for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).cache()


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def library_spans(engine, text):
    pieces = engine.encode(text, return_type="proto").pieces
    return [p.id for p in pieces], [p.begin for p in pieces], [p.end for p in pieces]


def test_pieces_and_their_bytes_match_the_library(docs, texts):
    model = PieceBpe.from_folder()
    engine = sentencepiece.SentencePieceProcessor(model_proto=model.model)
    found = piece_encoding.encode_documents(docs, model)
    assert found.count() == docs.count()
    rows = by_id(found)
    for n, text in enumerate(texts):
        ids, begins, ends = library_spans(engine, text or "")
        assert rows[n].token_ids == ids
        assert (rows[n].offsets[:-1], rows[n].offsets[1:]) == (begins, ends)
        assert model.decode(np.array(ids, dtype=np.int32)) == engine.decode(ids)
    assert piece_encoding.encode_documents(docs.limit(0), model).count() == 0


def test_normalisation_through_a_compiled_character_map():
    """The public NFKC rules put into the model, on characters that they replace."""
    rules = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=False
    ).serialized_normalizer_spec()
    size, length = len(rules), b""
    while size > 127:
        size, length = size >> 7, length + bytes([size & 127 | 128])
    plain = b"".join(raw for number, _, raw in _fields(PieceBpe.from_folder().model) if number != NORMALISER)
    model = PieceBpe(plain + bytes([NORMALISER << 3 | 2]) + length + bytes([size]) + rules)
    engine = sentencepiece.SentencePieceProcessor(model_proto=model.model)
    draw = random.Random(8)
    for _ in range(500):
        text = "".join(draw.choices("ﬁ①㍿ é 　é½Ａｶﾞ¨­​\x01\tab▁", k=draw.randint(1, 40)))
        ids, offsets = model.encode(text)
        assert (ids.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()) == library_spans(engine, text)


def test_other_models_are_refused():
    model = PieceBpe.from_folder().model
    with pytest.raises(ValueError, match="byte fallback"):
        PieceBpe(b"".join(raw for number, _, raw in _fields(model) if number != 2)).encode("a")


def runs_by_brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    numbers = np.unique(words, return_inverse=True)[1] if words else np.zeros(0)
    out = []
    for q in range(1, len(words) // 3 + 1):
        same = np.diff((numbers[:-q] == numbers[q:]).astype(int), prepend=0, append=0)
        for start, end in zip(np.flatnonzero(same == 1), np.flatnonzero(same == -1)):
            run = numbers[start : end + q]
            if len(run) >= max(24, 3 * q) and not any(
                q % d == 0 and (run[d:] == run[:-d]).all() for d in range(1, q)
            ):
                out.append((int(start), len(run), q))
    return sorted(out, key=lambda r: (r[0], r[2]))


def without_repetition(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs(docs, texts):
    found = word_runs.periodic_runs(docs)
    assert found.count() == docs.count()
    rows, with_runs = by_id(found), 0
    for n, text in enumerate(texts):
        words = word_runs.WORD.findall(text or "")
        if len(words) > 5_000:
            continue
        runs = runs_by_brute_force(words)
        with_runs += bool(runs)
        assert [tuple(r) for r in rows[n].runs] == runs
        assert rows[n].collapsed == without_repetition(words, runs)
    assert with_runs > 20
    assert word_runs.periodic_runs(docs.limit(0)).count() == 0


def test_runs_of_a_long_text_over_many_tiles(spark):
    unit = prose(700, 9).split()
    text = " ".join([*prose(333, 10).split(), *unit * 5, *unit[:123], *prose(50, 11).split()])
    [row] = word_runs.periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (333, 5 * 700 + 123, 700) in [tuple(r) for r in row.runs]
    assert [tuple(r) for r in row.runs] == runs_by_brute_force(text.split())


def test_alignment(docs, texts):
    byte_bpe, pieces = ByteBpe.from_folder(), PieceBpe.from_folder()
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, MODEL))

    def byte_ends(tokens):
        return np.cumsum(tokens).tolist()

    expected, in_docs = {}, Counter()
    repeated = 4
    for n, text in enumerate(texts):
        expected[n] = ([], [], [])
        if not text or "▁" in text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_ends, b_ends = byte_bpe.ends(np.array(a)).tolist(), byte_ends([pieces.sizes[i] for i in b])
        links, i, j = [], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            i, j = i + (a_ends[i] <= b_ends[j]), j + (b_ends[j] <= a_ends[i])
        expected[n] = (a, b, links)
        in_docs.update({link: 1 + (n == repeated) for link in set(links)})
    most = {}
    for (a, _), count in in_docs.items():
        most[a] = max(most.get(a, 0), count)

    aligned = alignment.align(docs, byte_bpe, pieces)
    scores = {r.row: r for r in alignment.link_scores(aligned, byte_bpe, pieces).collect()}
    sizes = alignment.groups(byte_bpe, pieces)("a_ids", "b_ids").alias("sizes")
    rows = aligned.select("*", sizes).select("*", "sizes.*").collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        a, b, links = expected[row.doc_id]
        assert (row.a_ids, row.b_ids) == (a, b)
        assert (sum(row.a_sizes), sum(row.b_sizes)) == (len(a), len(b))
        assert row.n_groups == len(row.a_sizes) == len(row.b_sizes)
        if not links:
            assert row.row not in scores
            continue
        assert scores[row.row].n_links == len(links)
        assert scores[row.row].n_best == sum(in_docs[k] == most[k[0]] for k in links)
        assert scores[row.row].count_sum == sum(in_docs[k] for k in links)
    assert alignment.align(docs.limit(0), byte_bpe, pieces).count() == 0


def test_groups_end_where_both_tokens_end():
    text = alignment.group_text(*map(np.array, ([1, 2, 3], [1, 3, 4], [2, 1], [1, 2])))
    assert text == "1,2|1;3|3,4"


@pytest.mark.parametrize("share", [0.01, 0.5])
def test_bitmaps_hold_their_documents(share):
    """Few documents are written as a list, many as bits."""
    draw = np.random.default_rng(2)
    held = draw.random((5, alignment.BLOCK)) < share
    held[2, :] = True
    pairs, docs = np.nonzero(held)
    got = {}
    for found, counts, column in alignment.bitmaps(pairs, docs):
        places = alignment.set_bits(column, counts)
        for pair, part in zip(found, np.split(places, np.cumsum(counts)[:-1])):
            got[int(pair)] = part.tolist()
    assert got == {k: np.flatnonzero(held[k]).tolist() for k in range(5)}
