"""The text operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cairn.llm import (
    archive,
    chunk_encoding,
    language,
    neighbours,
    passages,
    quality_model,
    quality_rules,
    simhash,
    source_mix,
    token_lengths,
)
from cairn.llm.byte_bpe import VOCABULARY, ByteBpe
from cairn.llm.components import connected_components
from cairn.runtime import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns whose names the operators also use inside.
SCHEMA = "doc_id long, text string, lang string, source string, row int, key string, bits int, _words int"


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    parts = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"]
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Nulls, empty and very long texts, copies, near copies and unusual characters."""
    base = prose(300, 1)
    passage = prose(80, 2)
    return [
        None,
        "",
        " \n\t ",
        "word",
        base,
        base,
        base.replace(" ", "  ", 3),
        base + " one more",
        "ÄÖÜ ß 中文 🙂 <|endoftext|> \x1c\x85 tail  \n",
        "a" * 5_000,
        "again and again " * 400,
        prose(30_000, 3),
        f"{prose(90, 4)}\n{passage}\n{prose(40, 5)}",
        f"{prose(60, 6)} {passage} {prose(70, 7)}",
        "line\nline\n\nother #|# line\nline",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, "en" if n % 3 else None, f"s{n % 2}", 1, "k", 2, 3) for n, t in enumerate(odd_texts())]
    rows += [rows[4], (None, "no id", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_quality_counts(docs, empty):
    def expected(text):
        words = WORD.findall(text or "")
        runs: dict[tuple, list[int]] = {}
        for i in range(len(words) - 2):
            runs.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + 3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = sorted(tuple(r[n] for n in names) for r in quality_rules.apply_quality_rules(docs).collect())
    assert got == sorted(expected(r.text) for r in docs.collect())
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_quality_rules_follow_their_group(spark):
    rows = [(n, prose(200, n), "en", "a") for n in range(60)]
    rows += [(100 + n, prose(200, n).replace(" ", " ## "), "en", "a") for n in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.apply_quality_rules(table, min_group=20).where("kept").collect()}
    assert kept == set(range(60))


def test_archive_round_trip(spark):
    rows = [(3, "u3", "same"), (1, "u1", "same"), (2, "u2", None), (5, "u5", ""), (4, None, "é\r\n\r\nx"), (1, "u1", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = archive.write_archive(pages, run_folder(spark, "archive"))
    records = archive.read_archive(spark, written)
    got = records.withColumn("record", archive.record_bytes(records)).collect()
    by_id = {r.page_id: r for r in got}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        assert bytes(by_id[page].payload) == data and by_id[page].payload_bytes == len(data)
        assert by_id[page].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {p: (r.record_type, r.refers_to) for p, r in by_id.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 2),
    }
    assert bytes(by_id[4].record).endswith(b"Content-Length: 7\r\n\r\n\xc3\xa9\r\n\r\nx\r\n\r\n")
    few = archive.write_archive(pages, run_folder(spark, "archive"), min_revisit_bytes=5)
    assert archive.read_archive(spark, few).where("record_type = 'revisit'").count() == 0
    none = archive.write_archive(pages.limit(0), run_folder(spark, "archive"))
    assert archive.read_archive(spark, none).count() == 0


def parsed_record(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Version, fields and block of one WARC record, whose declared length must hold."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert len(fields) == len(lines)
    size = int(fields["Content-Length"])
    assert rest[size:] == b"\r\n\r\n"
    return version, fields, rest[:size]


def test_records_are_valid_warc(spark):
    fetched = datetime(2024, 2, 29, 23, 59, 58, 120, tzinfo=timezone.utc)
    rows = [(1, "http://a.example/\r\nX: y", "text\r\n\r\nmore", fetched), (2, "http://b.example/", "text\r\n\r\nmore", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, fetched timestamp")
    written = archive.write_archive(pages, run_folder(spark, "archive"), captured_at="fetched")
    records = archive.read_archive(spark, written)
    found = records.select("page_id", archive.record_bytes(records).alias("data")).orderBy("page_id").collect()
    (version, first, body), (_, second, empty_body) = (parsed_record(bytes(r.data)) for r in found)
    assert version == "WARC/1.1" and body == b"text\r\n\r\nmore" and empty_body == b""
    assert first["WARC-Date"] == "2024-02-29T23:59:58.000120Z"
    assert abs(datetime.fromisoformat(second["WARC-Date"]) - datetime.now(timezone.utc)) < timedelta(hours=1)
    assert (first["WARC-Type"], second["WARC-Type"]) == ("response", "revisit")
    assert second["WARC-Refers-To"] == first["WARC-Record-ID"] != second["WARC-Record-ID"]
    assert "WARC-Profile" not in first and second["WARC-Profile"].endswith("/identical-payload-digest")
    assert first["WARC-Target-URI"] == "http://a.example/X: y"


def test_bpe_equals_the_tokenizers_library(docs, empty):
    bpe = ByteBpe.from_folder()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encode = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids
    encoded = chunk_encoding.encode_documents(docs, bpe)
    decoded = encoded.withColumn("text", chunk_encoding.decoded(bpe)("token_ids")).collect()
    key = lambda pair: (pair[0] is None, pair)
    assert sorted(((r.doc_id, r.token_ids, r.text) for r in decoded), key=key) == sorted(
        ((r.doc_id, encode(r.text), r.text or "") for r in docs.collect()), key=key
    )
    assert chunk_encoding.encode_documents(empty, bpe).count() == 0

    lengths = np.array([len(encode(r.text)) for r in docs.collect()])
    for r in token_lengths.length_histogram(docs, bpe).collect():
        longer = lengths[lengths >= r.n_tokens]
        assert (r.documents, r.documents_at_least) == ((lengths == r.n_tokens).sum(), len(longer))
        assert r.tokens_at_least == longer.sum()
        assert r.truncated_tokens == np.minimum(lengths, r.n_tokens).sum()
        assert r.share_within == pytest.approx((lengths <= r.n_tokens).mean())
    assert token_lengths.length_histogram(empty, bpe).count() == 0


def test_joints_are_repaired():
    bpe = ByteBpe.from_folder()
    draw = random.Random(5)
    for text in filter(None, odd_texts()):
        text = text[:3_000]
        cuts = sorted(draw.sample(range(len(text) + 1), min(6, len(text))))
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        pieces = [(p, None) if n % 3 == 0 else (None, bpe.encode(p)) for n, p in enumerate(parts)]
        assert chunk_encoding.join_pieces(bpe, pieces).tolist() == bpe.encode(text).tolist()


def groups_by_brute_force(prints: dict[int, int], most: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= most and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates(docs, empty):
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    known = docs.where("doc_id is not null")
    prints = {r.doc_id: plain(r.text) for r in known.collect()}
    groups = groups_by_brute_force(prints, 2)
    got = simhash.near_duplicates(known).collect()
    assert len(got) == known.count()
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", groups[r.doc_id]) for r in got)
    assert simhash.near_duplicates(docs).count() == docs.count()
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("compared", [1_000, 2])
@pytest.mark.parametrize("most", [1, 2, 3])
def test_fingerprint_links(spark, most, compared, monkeypatch):
    """Cells with more fingerprints than are compared in pairs are linked another way."""
    monkeypatch.setattr(simhash, "MOST_COMPARED", compared)
    draw = random.Random(most)
    prints = {}
    for n in range(12):
        value = draw.getrandbits(64)
        for step in range(4):
            prints[4 * n + step] = value
            for bit in draw.sample(range(64), draw.randint(0, 4)):
                value ^= 1 << bit
    signed = {i: p - (1 << 64) if p >> 63 else p for i, p in prints.items()}
    distinct = spark.createDataFrame([(p,) for p in set(signed.values())], "bits long")
    links = connected_components(simhash.linked_fingerprints(distinct, most))
    found = {r.node: r.component for r in links.collect()}
    groups = groups_by_brute_force(prints, most)
    same = lambda i, j: found.get(signed[i], signed[i]) == found.get(signed[j], signed[j])
    assert all(same(i, j) == (groups[i] == groups[j]) for i in prints for j in prints)


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).selectExpr("id as a", "id + 1 as b").union(spark.range(300, 305).selectExpr("id", "300L"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {n: 0 for n in range(201)} | {n: 300 for n in range(300, 305)}


def test_shared_passages(docs, empty):
    found = passages.shared_passages(docs)
    spans = {(r.doc_id, r.first_doc_id): (r.begin, r.end) for r in found.collect()}
    assert spans[(13, 12)] == (60, 140)
    assert (5, 4) in spans and not {0, 1, 2, 3, 9, 11, 12} & {d for d, _ in spans}
    left = {r.doc_id: r.text for r in passages.drop_repeated_passages(docs, found).collect()}
    assert left[13] == f"{prose(60, 6)} {prose(70, 7)}"
    assert left[12] == odd_texts()[12] and left[5] == "" and left[0] is None
    assert passages.shared_passages(empty).count() == 0


def test_fuzzy_passage(spark):
    passage = prose(200, 8).split()
    changed = [w if n % 15 else "changed" for n, w in enumerate(passage)]
    rows = [(1, " ".join(passage)), (2, prose(50, 9) + " " + " ".join(changed)), (3, prose(300, 10))]
    row = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first_doc_id) for r in row] == [(2, 1)]
    assert row[0].end - row[0].begin > 180 and row[0].matched_words >= 0.8 * (row[0].end - row[0].begin)


def found_passages(spark, texts: dict[int, str]) -> list[tuple[int, ...]]:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = passages.shared_passages(docs).collect()
    return sorted((r.doc_id, r.first_doc_id, r.begin, r.end, r.first_begin, r.first_end) for r in rows)


@pytest.mark.parametrize("words", [55, 100, 400])
def test_passages_around_own_words(spark, words):
    one, two = prose(words, 20), prose(words, 21)
    texts = {1: f"{one} {prose(60, 22)} {two}", 2: f"{one} {prose(60, 23)} {two}"}
    far = words + 60
    spans = [(0, words), (far, far + words)]
    assert found_passages(spark, texts) == [(2, 1, *s, *s) for s in spans]


def test_short_passages_with_changed_words(spark):
    # The changed words are made up for the test.
    passage = prose(55, 24).split()
    changed = [f"changed{n}" if n in (7, 46) else w for n, w in enumerate(passage)]
    long = prose(600, 25).split()
    often = [f"changed{n}" if n % 12 == 6 else w for n, w in enumerate(long)]
    texts = {1: " ".join(passage), 2: f"{prose(40, 26)} {' '.join(changed)} {prose(40, 27)}", 3: " ".join(long), 4: " ".join(often)}
    assert found_passages(spark, texts) == [(2, 1, 40, 95, 0, 55), (4, 3, 0, 600, 0, 600)]


def test_alignment_asks_for_words_beyond_the_given_ones(spark):
    shared = prose(2_000, 28)
    owners = {n: " ".join(shared.split()[200 * n : 200 * n + 200]) for n in range(1, 10)}
    found = found_passages(spark, {**owners, 20: shared, 30: shared})
    assert (30, 20, 0, 2_000, 0, 2_000) in found


def test_passage_whose_phrases_occur_singly_in_earlier_documents(spark):
    passage = prose(60, 30).split()
    strays = {n: " ".join(passage[n::9][:1] + prose(50, 40 + n).split()) for n in range(1, 10)}
    for n in range(56):
        strays[n % 9 + 1] += f" {' '.join(passage[n : n + 5])} {prose(40, 100 + n)}"
    texts = {**strays, 10: f"{prose(70, 50)} {' '.join(passage)}", 20: f"{' '.join(passage)} {prose(70, 51)}"}
    assert (20, 10, 0, 60, 70, 130) in found_passages(spark, texts)


def test_passage_whose_long_runs_occur_in_other_documents(spark):
    """Earlier documents hold every run of 40 words of the passage, none of them the whole."""
    passage = prose(55, 200).split()
    parts = {n + 1: f"{prose(30, 210 + n)} {' '.join(passage[n : n + 40])} {prose(30, 230 + n)}" for n in range(16)}
    shared = {20: f"{prose(70, 250)} {' '.join(passage)}", 30: f"{' '.join(passage)} {prose(70, 251)}"}
    assert found_passages(spark, {**parts, **shared}) == [(30, 20, 0, 55, 70, 125)]


def test_passage_repeated_within_a_document(spark):
    passage = prose(80, 60)
    texts = {1: f"{passage} {prose(50, 61)}", 2: f"{passage} {prose(90, 62)} {passage}"}
    assert found_passages(spark, texts) == [(2, 1, 0, 80, 0, 80), (2, 1, 170, 250, 0, 80)]


def test_runs_are_sampled_alike_alone_and_together():
    texts = [passages.word_hashes(t) for t in (prose(300, 62), "", prose(3, 63), prose(20, 64) + " a" * 90, prose(55, 65))]
    owners, *together = (column.tolist() for column in passages.seeds(texts, 50))
    alone = [(n, *run) for n, t in enumerate(texts) for run in zip(*[c.tolist() for c in passages.seeds([t], 50)[1:]])]
    assert sorted(zip(owners, *together)) == sorted(alone) and set(owners) == {0, 3, 4}


def test_run_of_very_many_documents_is_spread_over_tasks(spark):
    often = spark.range(3, 6_003, 1, 8).selectExpr("id doc_id", "7L seed", "int(id % 5) place", "int(id) around")
    rare = spark.createDataFrame([(1, 9, 4, 0), (2, 9, 6, 0), (2, 11, 0, 0)], often.schema)
    joined = passages._with_first_places(often.union(rare)).withColumn("task", F.spark_partition_id()).collect()
    assert {(r.seed, r.first_doc, r.first_place, r.first_around) for r in joined} == {(7, 3, 3, 3), (9, 1, 4, None)}
    assert len(joined) == 6_002 and max(Counter(r.task for r in joined).values()) < 2_000


def test_neighbours(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(600, 16)) * draw.uniform(0.5, 2, size=(600, 1))
    vectors[100:180] = vectors[100]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [1.0]), (None, [1.0] * 16), (904, [None] * 16), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in range(0, 600, 50)}
    hits = 0
    for q, ids in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        hits += len(set(best.tolist()) & set(ids))
        assert len(ids) == 10
    assert hits >= 0.9 * 10 * len(found)
    few = neighbours.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_languages(docs, empty, data_root, spark):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    trees = language.fit_languages(table.where("doc_id % 2 = 0"))
    found = language.identify_languages(table.where("doc_id % 2 = 1"), trees)
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    odd = {r.doc_id: r for r in language.identify_languages(docs, trees).collect()}
    assert all(odd[n].lang_pred == "und" and odd[n].score == 0 for n in (0, 1, 2))
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language.fit_languages(empty) is None
    assert language.identify_languages(docs, None).where("lang_pred = 'und'").count() == docs.count()


def test_every_label_counts_in_the_quality_model(spark):
    """One bad document among 25,000 good ones; the texts are made up for the test."""
    rows = spark.range(25_000).selectExpr("id AS doc_id", "concat('plain words of text ', id % 7) AS text")
    odd = F.col("doc_id") == 3
    table = rows.withColumn("text", F.when(odd, "|| 11 || 22 ||").otherwise(F.col("text")))
    model = quality_model.fit_quality(table, rows.select("doc_id", (~odd).cast("int").alias("quality")))
    rejected = table.where(model.score(F.col("text")) < quality_model.CUT)
    assert [r.doc_id for r in rejected.collect()] == [3]


def test_quality_model(docs, empty, data_root, spark):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    table, labels = read("documents"), read("labels")
    model = quality_model.fit_quality(table, labels.where("doc_id % 2 = 0"))
    scored = table.join(labels.where("doc_id % 2 = 1"), "doc_id").withColumn("score", model.score(F.col("text")))
    right = scored.where((F.col("score") >= quality_model.CUT) == (F.col("quality") == 1))
    assert right.count() >= 0.97 * scored.count()
    scores = [r[0] for r in docs.select(model.score(F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in scores)
    flat = quality_model.fit_quality(empty, labels)
    assert docs.where(flat.score(F.col("text")) < quality_model.CUT - 1e-9).count() == 0


def test_source_mix(spark, empty):
    sizes = {"big": 4_000, "mid": 1_500, "low": 1_200, None: 1_000}
    rows = [(n, s, "a b c") for s, count in sizes.items() for n in range(count)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = source_mix.mix_sources(table, max_repeats=2.0).cache()
    assert mixed.where("mix_pass = 1").count() == len(rows)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    power = 1 - np.log(2) / np.log(4)
    for source, count in sizes.items():
        assert counts[source] == pytest.approx(4_000 * (count / 4_000) ** power, rel=0.02)
    early = {r.source: r["count"] for r in mixed.where("mix_position < 0.25").groupBy("source").count().collect()}
    assert all(early[s] == pytest.approx(counts[s] / 4, rel=0.1) for s in sizes)
    whole = source_mix.mix_sources(table, max_repeats=1.0)
    assert whole.count() == len(rows)
    assert source_mix.mix_sources(empty).count() == 0
