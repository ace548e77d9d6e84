"""Operators that look at one text at a time. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tillflow.llm.byte_pairs import BytePairs, Coder, Prefixes, encode_texts
from tillflow.llm.isolation import anomaly, fit_forest
from tillflow.llm.language import LanguageModel, fit_languages, language_of
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.packing import cut_tokens, pack, plan_best_fit, token_pieces
from tillflow.llm.quality_rules import fit_rules, judge
from tillflow.llm.quality_score import feature_scale, fit_score, isotonic, quality_score
from tillflow.llm.repeated_lines import without_repeated_lines
from tillflow.llm.statistics import COUNTS, count_texts, features, text_counts
from tillflow.llm.token_lengths import CONTEXT_LIMITS_SQL, context_limits, token_counts
from tillflow.llm.url_rules import UrlRule, RuleAutomaton, judge_urls, rule_of
from tillflow.llm.vocabulary import SPLIT, read_ranks, tokenizer_file
from tillflow.session import BATCH_BYTES

ODD_TEXTS = [
    None, "", " ", "\n", "\n\n \n", "a", "a b", "a b c a b c", "a\na\n a\n\n\na", "  x\ty  é", "a a a a a", "don't WE'LL 's",
    "日本語テキスト 한국어 १२३ ½²", "😀😀 zażółć", "x\x1cy \x1c\u0085 z", "a" * 3000, "word " * 2000, "<|endoftext|> | # $", "\r\n\r\n x", "a b", "a b",
]


def documents(spark, texts, **extra):
    rows = [(k, t, *extra.values()) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {n} string" for n in extra))


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, length string")


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_encoding_equals_the_library_and_decodes_back(ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    coder, dice = Coder(BytePairs(ranks)), np.random.default_rng(1)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(dice.choice(list("ab cdé\n1 .'s　漢"), 60)) for _ in range(500)]
    for text in texts:
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_prefix_table_follows_appends_and_edits(ranks):
    pairs, dice = BytePairs(ranks), np.random.default_rng(2)
    data = "".join(dice.choice(list("abcdethe in"), 2000)).encode()
    table = Prefixes(pairs, data[:1500])
    table.append(data[1500:])
    assert table.last == Prefixes(pairs, data).last
    assert table.encode(777) == Prefixes(pairs, data[:777]).encode()
    assert table.replace(100, 103, b"hello") < 600
    assert table.encode() == Prefixes(pairs, data[:100] + b"hello" + data[103:]).encode()
    table.replace(0, len(table.data), b"")
    assert table.encode() == []


def test_encoded_rows(spark):
    out = encode_texts(documents(spark, ODD_TEXTS, n_tokens="clash"), keep_ids=True).collect()
    assert len(out) == len(ODD_TEXTS) and all(len(r["ids"]) == 4 * r["n_tokens"] for r in out)
    assert encode_texts(empty(spark)).collect() == []


def test_counts_equal_plain_python():
    def plain(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for k in range(len(words) - 2):
            if seen[tuple(words[k : k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(lines), len(set(words))]

    assert count_texts(pa.array(ODD_TEXTS))[:, :7].tolist() == [plain(t) for t in ODD_TEXTS]


def test_forest_sets_outliers_apart():
    dice = np.random.default_rng(4)
    rows = np.vstack([dice.normal(size=(500, 2)), [[9.0, 9.0]]])
    scores = anomaly(rows, fit_forest(rows))
    assert scores.argmax() == 500 and 0 < scores.min() and scores.max() < 1
    assert anomaly(rows, fit_forest(rows[:0])).tolist() == [0] * 501


def prose(dice, junk=False):
    words = ["".join(dice.choice(list("aeioustrnm"), dice.integers(2, 9))) for _ in range(120)]
    return " ".join(f"{w}$$ #" for w in words) if junk else " ".join(words) + "."


def test_quality_by_rules_and_by_score(spark):
    dice = np.random.default_rng(5)
    texts = [prose(dice, k % 5 == 0) for k in range(600)] + ODD_TEXTS
    counted = documents(spark, texts).select("doc_id", text_counts(F.col("text")).alias("counts"))
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(0, 400)] + [(None, 1), (1, None)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judge(counted, fit_rules(counted, labels)).collect()}
    assert np.mean([kept[k] == (k % 5 > 0) for k in range(400, 600)]) > 0.97
    assert not any(kept[k] for k in range(600, 612))
    score = dict(counted.select("doc_id", quality_score(F.col("counts"), fit_score(counted, labels))).collect())
    assert np.mean([(score[k] >= 0.3) == (k % 5 > 0) for k in range(400, 600)]) > 0.97
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == len(texts)


def test_texts_of_codes_or_digits_are_rejected(spark):
    dice = np.random.default_rng(9)
    codes = [("0123456789abcdef", 32), ("ABCDEFGHabcdefghijklmnop+/01234567", 44), ("0123456789", 5)]
    code = lambda letters, size: " ".join("".join(dice.choice(list(letters), size)) for _ in range(60))
    texts = [code(*codes[k // 20 % 3]) if k % 20 == 0 else prose(dice) for k in range(600)]
    counted = documents(spark, texts).select("doc_id", text_counts(F.col("text")).alias("counts"))
    labels = spark.createDataFrame([(k, 1) for k in range(600) if k % 20], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judge(counted, fit_rules(counted, labels)).collect()}
    assert not any(kept[k] for k in range(0, 600, 20))
    assert np.mean([kept[k] for k in range(600) if k % 20]) > 0.99


def test_few_good_labels_already_set_the_thresholds(spark):
    dice = np.random.default_rng(12)
    codes = lambda: " ".join("".join(dice.choice(list("0123456789abcdef"), 32)) for _ in range(60))
    counted = documents(spark, [codes() if k % 20 == 0 else prose(dice) for k in range(600)]).select("doc_id", text_counts(F.col("text")).alias("counts"))
    labels = spark.createDataFrame([(k, 1) for k in range(1, 20)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judge(counted, fit_rules(counted, labels)).collect()}
    assert not any(kept[k] for k in range(0, 600, 20))
    assert np.mean([kept[k] for k in range(600) if k % 20]) > 0.9


def test_features_are_scaled_by_every_row(spark):
    dice = np.random.default_rng(13)
    counted = documents(spark, [prose(dice) for _ in range(300)] + ODD_TEXTS).select("doc_id", text_counts(F.col("text")).alias("counts")).repartition(5)
    rows = counted.select("counts.*").toArrow()
    values = features(np.stack([rows[name].to_numpy() for name in COUNTS], 1))
    mean, spread = feature_scale(counted)
    assert np.allclose(mean, values.mean(0)) and np.allclose(spread, values.std(0), atol=1e-6)


def test_quality_without_rows_or_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    for docs in (empty(spark), documents(spark, ["a b"])):
        counted = docs.select("doc_id", text_counts(F.col("text")).alias("counts"))
        assert judge(counted, fit_rules(counted, none)).count() == docs.count()
        assert [r[0] for r in counted.select(quality_score(F.col("counts"), fit_score(counted, none))).collect()] == [0.5] * docs.count()


def test_isotonic_curve_rises():
    raw, level = isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([10, 10, 10, 10]), np.array([0, 5, 3, 10]))
    assert (np.diff(level) >= 0).all() and (np.diff(raw) >= 0).all() and level[2] == pytest.approx(8.5 / 21)


def test_language_of_held_out_texts(spark):
    dice = np.random.default_rng(6)
    sounds = {"xx": ["ka", "ti", "mo"], "yy": ["éa", "ü", "strz"]}
    rows = [(k, " ".join("".join(dice.choice(sounds[lang], 3)) for _ in range(30)), lang) for k in range(200) for lang in sounds]
    docs = spark.createDataFrame(rows + [(1, None, "xx"), (2, "ka ti", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 4 != 2"))
    told = docs.where("doc_id % 4 = 2 and text is not null and lang is not null").select("lang", language_of(F.col("text"), model).alias("t")).collect()
    assert np.mean([r["lang"] == r["t"]["lang_pred"] for r in told]) > 0.98
    odd = documents(spark, ODD_TEXTS).select("text", language_of(F.col("text"), model).alias("t")).collect()
    for r in odd:
        assert (r["t"]["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) and 0 <= r["t"]["score"] <= 1
    nothing = fit_languages(docs.limit(0))
    assert docs.select(language_of(F.col("text"), nothing)["lang_pred"]).distinct().collect() == [("und",)]


@pytest.mark.parametrize("known", [2, 4])
def test_texts_in_an_unlearnt_language_are_rejected(spark, known):
    dice = np.random.default_rng(10)
    sounds = [["ka", "ti", "mo"], ["éa", "ü", "strz"], ["lu", "ghe", "po"], ["wy", "dda", "fi"], ["xo", "zu", "be"]]
    text = lambda k: " ".join("".join(dice.choice(sounds[k], 3)) for _ in range(30))
    docs = spark.createDataFrame([(text(k), str(k)) for _ in range(600) for k in range(known)], "text string, lang string")
    model = fit_languages(docs)
    accepted = lambda texts: np.mean([r[0] for r in documents(spark, texts).select(language_of(F.col("text"), model)["accepted"]).collect()])
    assert accepted([text(4) for _ in range(100)]) < 0.02
    assert accepted([text(k % known) for k in range(200)]) > 0.97


def test_a_text_gets_one_answer_whatever_lies_beside_it(spark):
    dice = np.random.default_rng(12)
    sounds = {"xx": ["ka", "ti", "mo"], "yy": ["ta", "ki", "mu"]}
    text = lambda lang: " ".join("".join(dice.choice(sounds[lang], 3)) for _ in range(30))
    model = fit_languages(spark.createDataFrame([(text(lang), lang) for _ in range(100) for lang in sounds], "text string, lang string"))
    texts = ["ka", "ka", "mu", "ka", None, "ka", "", "ka", "k", "ka"]
    told = documents(spark, texts).coalesce(1).select("text", language_of(F.col("text"), model).alias("t")).where("text = 'ka'")
    assert told.distinct().count() == 1


@pytest.mark.parametrize(
    "prepare",
    [
        lambda docs: fit_languages(docs.withColumn("lang", F.lit("xx"))),
        lambda docs: language_of(F.col("text"), LanguageModel()),
        lambda docs: text_counts(F.col("text")),
        without_repeated_lines,
        near_duplicates,
        token_pieces,
    ],
)
def test_long_texts_reach_python_in_small_batches(spark, prepare):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    spark.conf.unset(BATCH_BYTES)
    prepare(documents(spark, ["a b", "c d"]))
    long = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = [r["size"] for r in long.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 5_000_000


def test_a_session_keeps_its_own_batch_size(spark):
    spark.conf.set(BATCH_BYTES, "1m")
    text_counts(F.col("text"))
    assert spark.conf.get(BATCH_BYTES) == "1m"
    spark.conf.unset(BATCH_BYTES)


def test_copies_leave_room_for_a_language(spark):
    dice = np.random.default_rng(11)
    sounds = {"xx": ["ka", "ti", "mo"], "yy": ["ta", "ki", "mu"]}
    text = lambda lang: " ".join("".join(dice.choice(sounds[lang], 3)) for _ in range(30))
    docs = spark.createDataFrame([(text(lang), lang) for _ in range(200) for lang in sounds], "text string, lang string")
    copies = spark.range(40_000).select(F.lit(text("yy")).alias("text"), F.lit("yy").alias("lang"))
    model = fit_languages(docs.union(copies), texts_per_language=200)
    told = documents(spark, [text("yy") for _ in range(100)]).select(language_of(F.col("text"), model)["lang_pred"]).collect()
    assert np.mean([r[0] == "yy" for r in told]) > 0.98


def test_urls(spark):
    urls = {
        "http://a.Example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12?q=/es/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://x.net/.example.org/es/": ("x.net", "/.example.org/es/", None, "allow"),
        "http://x.com/fr/#a": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://org": ("org", "", None, "allow"),
        "http://ÉA.org/ x": ("Éa.org", "/ x", "org/", "allow"),
        "no host": ("", "", None, "allow"),
        "http://a\nb.org/c\nd": ("a\nb.org", "/c\nd", "org/", "allow"),
        "http://x.org/" + "y" * 5000: ("x.org", "/" + "y" * 5000, "org/", "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages).collect()}
    assert got == urls
    assert judge_urls(pages.limit(0)).collect() == []


def test_wildcards_against_regular_expressions():
    dice = np.random.default_rng(7)
    pick = lambda letters, most: "".join(dice.choice(list(letters), dice.integers(1, most)))
    rules = tuple(UrlRule(pick("ab.*?", 6).lstrip("*"), "/" + pick("ab/*?", 30), "block") for _ in range(40))
    texts = [(pick("ab.", 9), "/" + pick("ab/", 40)) for _ in range(300)]
    codes = [np.array([*f".{h}".encode(), 256, *p.encode()]) for h, p in texts]
    as_regex = lambda glob: re.escape(glob).replace(r"\*", ".*").replace(r"\?", ".")
    want = [[bool(re.search(rf"\.{as_regex(r.host)}$", f".{h}") and re.match(as_regex(r.path), p)) for r in rules] for h, p in texts]
    assert RuleAutomaton(rules).match(codes).tolist() == want


def test_context_limits_equal_their_statement(spark):
    import duckdb

    lengths = spark.createDataFrame([(int(x),) for x in np.random.default_rng(8).integers(0, 3000, 900)], "length long")
    frame = lengths.toPandas()
    con = duckdb.connect()
    con.register("lengths", frame)
    want = sorted(con.execute(CONTEXT_LIMITS_SQL).fetchall())
    for a, b in zip(sorted(map(tuple, context_limits(lengths).collect())), want, strict=True):
        assert a == pytest.approx(b)
    assert context_limits(lengths.limit(0)).collect() == []
    assert token_counts(documents(spark, ODD_TEXTS)).where("length = 0").count() == 2


@pytest.mark.parametrize("limit", [1, 7, 64])
def test_best_fit_plan_places_every_piece_once(limit):
    dice = np.random.default_rng(limit)
    histogram = Counter(dice.integers(1, limit + 1, 500).tolist())
    room, ranks = Counter(), Counter()
    for length, begin, end, each, first, offset in plan_best_fit(histogram, limit):
        ranks[length] += end - begin
        for k in range(end - begin):
            assert offset + k % each * length + length <= limit
            room[first + k // each] += length
    assert ranks == histogram and max(room.values()) <= limit
    assert len(room) <= 1.25 * sum(k * n for k, n in histogram.items()) / limit + 1


def test_packed_pieces(spark):
    from tokenizers import Tokenizer

    texts = ODD_TEXTS + ["one two three " * k for k in range(0, 900, 40)]
    docs = documents(spark, texts, length="clash").union(documents(spark, ["x"], length="clash").selectExpr("null", "text", "length"))
    packed = pack(token_pieces(docs, keep_ids=True)).toPandas()
    rows = packed.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 1024
    coder = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        own = rows[rows.doc_id == k].sort_values("piece")
        ids = coder.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == cut_tokens(len(ids), 1024)[:-1] and (own.length[1:] == 1024).all()
    assert pack(token_pieces(empty(spark))).collect() == []


def test_unmatched_rules_are_null(spark):
    assert spark.range(1).select(rule_of(F.lit("a"), F.lit("/"), (UrlRule("b", "/", "block"),))).first()[0] is None
