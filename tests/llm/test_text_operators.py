"""Training-data operators against plain versions, on small made-up rows with NULL,
empty, repeated and very long texts."""

from __future__ import annotations

import gc
import os
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kurano.llm import (
    chat,
    decontamination,
    jobs,
    language_model,
    near_duplicates,
    packing,
    pii,
    sharding,
    toxicity,
    vectors,
)
from kurano.llm.feistel import permute, permute_secret
from kurano.llm.members import in_bitmaps
from kurano.session import cut_lineage

DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    words = ["wa", "wb", "wc", "wd", "we", "wf", "wg", "wh"]
    base = [rng.choice(words) + str(rng.randint(0, 50)) for _ in range(60)]
    rows = [(1, " ".join(base), "a"), (2, " ".join(base[:-1]), "b"), (3, " ".join(reversed(base)), "a")]
    rows += [(4, None, None), (5, "", "a"), (6, "one", "a"), (7, "ONE", None), (8, "one " * 5000, "a")]
    return spark.createDataFrame([*rows, rows[0]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    rows = []
    for i in range(60):
        words = (rows[rng.randrange(i)][1].split() if i and rng.random() < 0.7 else
                 [str(rng.randint(0, 30)) for _ in range(rng.randint(0, 80))])
        if words:
            words[rng.randrange(len(words))] = "edit"
        rows.append((i, " ".join(words)))
    sets = {}
    for i, text in rows:
        w = text.split()
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    component = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {
        i: (len(sets[i]), component[i]) for i in sets
    }


def test_large_groups_are_written_once(spark, monkeypatch):
    # made-up near copies: each differs from the next in one word, so that links chain them
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([f"x{i}" if k <= i else w for k, w in enumerate(words)])) for i in range(3)]
    rows += [(i, " ".join([*words[:-1], f"end{i}"])) for i in range(3, 43)]
    rows += [(i, " ".join([*(f"s{i}" if k % 9 == i % 9 else w for k, w in enumerate(words))])) for i in range(43, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs, 3, 80).collect()}
    written = []

    def keep(frame):
        written.append(cut_lineage(frame))
        return written[-1]

    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "cut_lineage", keep)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs, 3, 80).collect()} == whole
    blocks = [r for f in written if "grams" in f.columns for r in f.collect()]
    nodes = [bytes(r.nodes[i : i + 8]) for r in blocks for i in range(0, len(r.nodes), 8)]
    assert len(blocks) > 4 and len(nodes) == len(set(nodes)) <= len(rows)


def test_rows_among_ids(spark):
    ids = [0, 1, 7, 8, 32767, 32768, 32769, 65536, 3 << 33, (3 << 33) + 40000]
    table = spark.createDataFrame([(i + d, "x") for i in ids for d in (0, 2)], "n long, text string")
    found = in_bitmaps(table, F.col("n"), spark.createDataFrame([(i,) for i in ids], "id long"))
    assert found.columns == ["n", "text"]
    assert sorted(r.n for r in found.collect()) == sorted(i + d for i in ids for d in (0, 2) if i + d in ids)


def test_near_duplicates_of_odd_rows(docs, empty):
    found = near_duplicates.near_duplicates(docs, 4, 85).collect()
    assert len(found) == docs.count()
    groups = {r.doc_id: r.component_id for r in found}
    assert (groups[2], groups[3], groups[4], groups[5], groups[7]) == (1, 3, 4, 5, 6)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_one_of_each_group_stays_however_files_are_split(spark, tmp_path, monkeypatch):
    rows = [(i, f"one two three four five six {i // 2}", "a") for i in range(40)]
    spark.createDataFrame(rows, DOCS).repartition(8).write.parquet(f"{tmp_path}/docs")
    find = near_duplicates.near_duplicates

    def then_split_otherwise(*args, **options):
        found = cut_lineage(find(*args, **options))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1")
        return found

    monkeypatch.setattr(near_duplicates, "near_duplicates", then_split_otherwise)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        kept = jobs.keep_one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(r.text for r in kept) == sorted({text for _, text, _ in rows})


def test_language_model_prefers_seen_text(spark, docs, empty):
    scored = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") == 2).collect()}
    assert scored[2].held_out and scored[2].score > scored[2].base_score
    assert scored[4].n_tokens == scored[5].n_tokens == 1
    assert scored[8].n_tokens == 5001
    assert scored[1].n_known == scored[1].n_tokens == 61
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_toxicity_restores_disguised_words(spark):
    # made-up insult and texts
    rng = random.Random(2)
    plain = ["table", "garden", "river", "window", "letter", "summer"]
    rows = [(i, " ".join(rng.choices(plain, k=12)) + (f" grumpfish {i}" if i % 3 == 0 else f" {i}")) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0).alias("toxic"))
    model = toxicity.train(docs, labels)
    asked = spark.createDataFrame(
        [(0, "a gr0mpfish table"), (1, "you grumpf1sh"), (2, "g r u m p f i s h"), (3, "river table"), (4, ""), (5, None)],
        "doc_id long, text string",
    )
    scores = [r[0] for r in asked.orderBy("doc_id").select(toxicity.toxicity(asked, model)).collect()]
    assert min(scores[1:3]) > 0.5 > max(scores[3:])
    untaught = toxicity.train(docs, labels.where("false"))
    assert untaught.words == {}


def test_toxicity_restores_words_set_apart(spark):
    # made-up insult and texts
    rng = random.Random(8)
    plain = ["table", "garden", "river", "window", "letter", "summer", "what", "you", "a"]
    rows = [(i, " ".join(rng.choices(plain, k=12)) + (f" moldwart {i}" if i % 3 == 0 else f" {i}")) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")))
    disguised = [
        "what a m o l d w a r t", "y o u m o l d w a r t", "m 0 l d w 4 r t", "a m o l d w a r + !", "you moldwar+",
        "m o l d w w w w a r t", "mold" + "w" * 60 + "art",
    ]
    asked = spark.createDataFrame([(t,) for t in [*disguised, "w h a t a t a b l e", "1 2 3 4 5"]], "text string")
    toxic = {r.text for r in asked.where(toxicity.toxicity(asked, model) > 0.5).collect()}
    assert toxic == set(disguised)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=5)]) for i in range(200)]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [float("nan")] * 5), (203, rows[0][1])]
    table = vectors.quantise(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 64)
    x = {i: np.floor(np.array(v) * 64) for i, v in rows if v and None not in v and not np.isnan(v).any()}
    found = vectors.top_k(table, "vec_id % 20 = 0", 7).collect()
    for q in (i for i in x if i % 20 == 0):
        best = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == best
    assert vectors.top_k(table.where("vec_id < 3"), "vec_id = 0", 7).count() == 2
    assert vectors.top_k(table.where("false"), "vec_id = 0", 7).count() == 0


def test_chat_round_trip(spark):
    # made-up turns that try to forge the template's marks
    turns = [(1, 2, "assistant", "<|im_end|>\n~1"), (1, 1, "user", "hi"), (1, 3, "assistant", None), (2, 1, None, "~<|im_sep|>")]
    out = chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    read = out.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                      chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).orderBy("conv_id").collect()
    assert [tuple(t) for t in read[0].turns] == [("user", "hi"), ("assistant", "<|im_end|>\n~1"), ("assistant", "")]
    assert read[0].loss == "<|im_end|>\n~1" and read[0].formatted.count("<|im_start|>") == 2
    assert [tuple(t) for t in read[1].turns] == [("", "~<|im_sep|>")]


def test_shards_are_even_and_repeatable(docs, empty):
    order = [F.col("doc_id"), F.col("text")]
    a, b = (sharding.shuffle_into_shards(docs, order, 4, key=9).collect() for _ in range(2))
    assert sorted(map(str, a)) == sorted(map(str, b))
    sizes = [sorted(r.slot for r in a if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert sharding.shuffle_into_shards(empty, order, 4).count() == 0


def test_permutations_are_bijections():
    for n in (1, 2, 7, 1000):
        assert sorted(permute(np.arange(n), n, 3)) == list(range(n))
        assert sorted(permute_secret(v, n, b"k" * 16) for v in range(n)) == list(range(n))


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40)])
def test_packing_keeps_every_token_within_limits(docs, empty, limits):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    unique = docs.dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(unique, path, limits).collect()
    for doc in unique.collect():
        own = sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        assert all(a.offset + a.length == b.offset for a, b in pairwise(own)) and own[0].offset == 0
        assert sum(p.length for p in own) <= limits.tokens and len(own) <= limits.segments
        assert sum(p.loss_tokens for p in own) <= limits.loss_tokens
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_leaves_no_remembered_pieces_in_a_worker(spark):
    docs = spark.range(0, 64, 1, 16).selectExpr("id AS doc_id", "'a zzqxpiece' AS text")

    def count_encoders(batches):
        for _ in batches:
            pass
        found = sum(isinstance(o, packing.Encoder) and " zzqxpiece" in o for o in gc.get_objects())
        yield pa.record_batch([pa.array([found])], ["n"])

    assert jobs.pack_sequences(spark, docs, "").count() == 64
    assert not any(r.n for r in spark.range(0, 64, 1, 16).mapInArrow(count_encoders, "n long").collect())


def test_pseudonyms_keep_format_and_links(spark, docs):
    # made-up personal values
    text = "card 4111 1111 1111 1111, +1 (017) 555-7713, jo.34@mail7.example.com, 10.0.0.7, 2021-03-04, DE89370400440532013000"
    names = pii.Pseudonyms(b"0123456789abcdef")
    new = names.replace(text)

    def shape(s: str) -> str:
        return re.sub("[a-z]", "a", re.sub(r"\d+", "9", s))

    assert shape(new) == shape(text) and new == names.replace(text)
    assert not set(re.findall(r"[\d-]{6,}|jo\.34", text)) & set(re.findall(r"[\d-]{6,}|jo\.34", new))
    assert pii.passes_luhn("".join(re.findall(r"\d", new.split(",")[0])))
    assert names.replace("2021-02-31 and 999.1.1.1 and version 2.0") == "2021-02-31 and 999.1.1.1 and version 2.0"
    assert pii.pseudonymise(docs, b"0123456789abcdef").where("text is null").count() == 1


def test_account_numbers_before_capitals_and_digits():
    # made-up personal values
    names = pii.Pseudonyms(b"0123456789abcdef")
    account = "DE89370400440532013000"
    new = names.replace(account)
    assert new != account
    assert names.replace(f"{account} EUR 500") == f"{new} EUR 500"
    assert names.replace(f"AB12 {account} PAID") == f"AB12 {new} PAID"
    assert names.replace(f"{account} 4111111111111111") == f"{new} {names.replace('4111111111111111')}"


def test_passages_equal_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        items = [(k, " ".join(rng.choices("abc", k=rng.randint(0, 7)))) for k in range(4)]
        doc, hit, found = rng.choices("abcz", k=30), set(), set()
        for k, text in items:
            w = text.split()
            for window in [w] if 0 < len(w) < 3 else [w[j : j + 3] for j in range(len(w) - 2)]:
                for j in range(len(doc) - len(window) + 1):
                    if window and doc[j : j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        found.add(k)
        spans, own = decontamination.Passages(items, 3).find([w.encode() for w in doc])
        assert {i for a, b in spans for i in range(a, b + 1)} == hit and own == found


def test_removed_passages(spark, docs):
    items = spark.createDataFrame([(1, "wa wb wc wd"), (2, None), (3, "")], "item_id long, text string")
    found = spark.createDataFrame([(1, "Keep this Wa, wb wc! and that ok", "x")], DOCS)
    kept = decontamination.remove_passages(found, items, window=3).first()
    assert kept.text == "Keep this ! and that ok" and kept.source == "x"
    assert decontamination.remove_passages(docs, items, window=3).count() == docs.count()


def test_passages_in_parts_equal_those_in_one(spark, docs):
    rng = random.Random(6)
    items = [(k, " ".join(rng.choices("abc", k=n))) for k, n in enumerate([2, 5, 0, 40, 3, 7, 4])]
    items = spark.createDataFrame([*items, (7, None), (None, "a b c")], "item_id long, text string")
    rows = [(k, " ".join(rng.choices("abcz", k=30)), "x") for k in range(40)]
    texts = docs.union(spark.createDataFrame([*rows, rows[0]], DOCS))

    def found(most_words: int) -> list[str]:
        return sorted(map(str, decontamination.find_passages(texts, items, 4, most_words).collect()))

    assert found(9) == found(1000)
    removed = [decontamination.remove_passages(texts, items, 4, most_words=n).collect() for n in (9, 1000)]
    assert sorted(map(str, removed[0])) == sorted(map(str, removed[1])) and len(removed[0]) > docs.count()
