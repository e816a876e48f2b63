"""Text-level operators against the libraries they reproduce, exact round trips and held-out rows."""

import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corvid.llm import queries, token_store
from corvid.llm.byte_pair_encoding import PATTERN, BytePairEncoder, encode_documents, parse_ranks
from corvid.llm.language_id import first_by_hash, identify_languages, learn_languages
from corvid.llm.resharding import least_transfers, reshard, rewrite_moved
from corvid.llm.secret_scan import find_secrets, window_entropy
from corvid.llm.token_store import RangeCoder, read_tokens, shared_frequencies, write_tokens

SCHEMA = "doc_id long, text string"
ODD = ["", None, " ", "  a  b ", "it's the end<|endoftext|>\r\n\r\n x", "日本語   é é", "🎉" * 50, "\x1c\x85\x0b", "word " * 20_000, "a" * 3000, "ſecret=abcdefgh"]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_those_of_the_library(spark):
    with open(_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours, draw = BytePairEncoder(ranks), random.Random(1)
    parts = ["a", "aa", " ", "  ", "\n", "\t", "é", "ß", "1", "23", "'s", "!", "==", "\x1c", "\xa0", "　", "日本", "🎉", "tion", "the", "A", "zz"]
    for text in [*filter(None, ODD), *("".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000))]:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode_ordinary(text), text
    rows = [*enumerate(ODD), (None, "x"), (3, ODD[3])]
    found = encode_documents(spark.createDataFrame(rows, SCHEMA), _file("byte_bpe_50k.tiktoken")).collect()
    assert sorted(bytes(row.decoded) for row in found) == sorted((text or "").encode() for _, text in rows)


def test_range_coder_round_trip_from_every_checkpoint():
    draw = np.random.default_rng(1)
    for n, kinds in ((0, 1), (1, 1), (700, 3), (20_000, 5000)):
        symbols = (draw.pareto(1, n) * 3).astype(int).clip(max=kinds - 1)
        frequencies = shared_frequencies(np.bincount(symbols, minlength=kinds) + 0.0 + (n == 0), 16)
        assert frequencies.sum() == 1 << 16 and frequencies.min() >= 1
        coder, cuts = RangeCoder(frequencies), [0, n // 3, n // 2] if n > 2 else [0]
        stream, points = coder.encode(symbols, cuts)
        for (word, states), cut, end in zip(points, cuts, [*cuts[1:], n]):
            assert (coder.decode(stream[word:], states, end - cut)[0] == symbols[cut:end]).all()


def test_token_store_returns_the_library_ids(spark, tmp_path):
    rows = [(k * 7 % 11, text) for k, text in enumerate(ODD)] + [(None, "first"), (4, "again")]
    write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / "store"), _file("word_bpe_49k.json"))
    found = sorted(read_tokens(spark, str(tmp_path / "store")).collect(), key=lambda row: row.start)
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    expected = [(doc, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]) for doc, text in rows]
    ours = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in found]
    assert sorted(ours, key=str) == sorted(expected, key=str)
    assert [doc for doc, _ in ours] == sorted((doc for doc, _ in rows), key=lambda doc: -1 if doc is None else doc)
    assert [row.start for row in found] == [sum(len(ids) for _, ids in ours[:k]) for k in range(len(ours))]
    write_tokens(spark.createDataFrame([], SCHEMA), str(tmp_path / "empty"), _file("word_bpe_49k.json"))
    assert read_tokens(spark, str(tmp_path / "empty")).count() == 0


def test_words_are_forgotten_once_texts_are_encoded():
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    steps = [token_store._count, token_store._encode(np.array([1], np.uint32), np.array([1 << 16], np.uint64))]
    for step in steps:
        token_store.word_tokenizer(content).encode("some words")
        list(step(iter([])))
        assert not token_store._TOKENIZERS


def test_repeated_words_are_tokenized_once():
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        words, made = token_store.WordTokenizer(file.read())._words, []
    words.make = lambda word: made.append(word) or b""
    for word in [*range(300_000), *range(300_000)]:
        words[word]
    assert len(made) == 300_000


def test_secrets_equal_python_patterns(spark):
    # Credentials and names here are made up for the test.
    draw = random.Random(2)
    parts = ["password", "SECRET", "token", "apikey", "api_key", " ", "=", ":", "'", '"', "abc123", "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789abcdef", "é🎉", "\n", "-"]
    rows = [*enumerate(["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(600)] + ODD), (None, "token=abcdef")]
    shapes = [(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    texts = dict(rows)
    for row in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect():
        text = texts[row.doc_id] or ""
        found = [(m.start(), kind, m.end()) for kind, (shape, group, least) in enumerate(shapes) for m in re.finditer(shape, text, re.ASCII | (re.IGNORECASE if kind == 0 else 0)) if len(m[group]) >= least]
        assert [tuple(span) for span in row.base] == sorted(found)


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # Credentials made up for the test.
    key, digits = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2
    texts = {1: f"{key} {digits} token=abcdef", 2: f"{key} {key} {key}", 3: f"password: {digits}", 4: digits, 5: "plain", 6: None}
    spark.createDataFrame([*texts.items()], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: (row.n_assign, row.n_access, row.n_hex) for row in queries.suspected_secrets(spark, str(tmp_path)).collect()}
    assert found == {1: (1, 1, 1), 2: (0, 3, 0), 3: (1, 0, 1), 4: (0, 0, 1), 5: (0, 0, 0), 6: (0, 0, 0)}


def test_paths_and_names_are_no_secrets(spark):
    # The last two are made up to look like keys.
    paths = ["2023/05/10/how-to-build-a-garden-shed", "python3/dist-packages/numpy", "/usr/lib/x86/share/fonts2/DejaVu-Sans-Bold", "chapter12/section-4/" * 20_000]
    keys = ["q7Zr2mX9vLk4Tn8bWc3Yp6Hd1Js5Gf0A", "b8K/x3Qz-m5Vt7Rn_w2Ly9Pc4Hd6Jf1Sg"]
    found = find_secrets(spark.createDataFrame([*enumerate(paths + keys)], SCHEMA)).where(F.size("added") > 0)
    assert sorted(row.doc_id for row in found.collect()) == [4, 5]


def test_sliding_entropy_and_allow_list(spark):
    draw = random.Random(3)
    strings = ["".join(draw.choices("abcXYZ0189", k=draw.randint(20, 60))) for _ in range(50)]
    for row in spark.createDataFrame([(s,) for s in strings], "s string").select("s", window_entropy(F.col("s")).alias("h")).collect():
        windows = [row.s[k : k + 20] for k in range(len(row.s) - 19)]
        assert row.h == pytest.approx(max(-sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w)) for w in windows))
    # The first string is a made-up key; the others are a word, a UUID and a number.
    texts = ["see qX7vB2mK9pL4wZ8nR5tY1c here", "donaudampfschifffahrtsgesellschaft", "123e4567-e89b-12d3-a456-426614174000", "1234567890123456789012345"]
    found = find_secrets(spark.createDataFrame([*enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in row.added] for row in found] == [[(4, 26)], [], [], []]


@pytest.mark.parametrize("alphabet", ["0123456789abcdef", "0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz234567", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"])
def test_random_keys_of_every_alphabet_are_found(spark, alphabet):
    # The keys are made up for the test.
    draw = random.Random(4)
    keys = ["1" + "".join(draw.choices(alphabet, k=19)) for _ in range(1000)]
    found = find_secrets(spark.createDataFrame([*enumerate(keys)], SCHEMA)).where(F.size("added") > 0).count()
    assert found >= 975


def test_transfers_move_the_least():
    for sizes, capacities in (([100, 0, 0], [34, 33, 33]), ([50] * 4, [100, 100]), ([10, 30], [20, 10, 10]), ([], [0, 0]), ([5, 9, 1], [5, 5, 5])):
        flows = least_transfers(sizes, capacities)
        assert [sum(n for a, _, n in flows if a == k) for k in range(len(sizes))] == sizes
        assert [sum(n for _, b, n in flows if b == k) for k in range(len(capacities))] == capacities
        assert sum(n for a, b, n in flows if a != b) == sum(sizes) - sum(map(min, zip(sizes, capacities)))


def test_resharding_places_every_row(spark, tmp_path):
    draw = random.Random(4)
    rows = [(k, "é" * draw.randint(0, 200), f"f{k % 3 if k % 3 else 0}") for k in range(900)] + [(None, None, None), (1, "again", "f0"), (1, "again", "f0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string")
    placed = rewrite_moved(reshard(docs, "file", 5), str(tmp_path / "shards")).collect()
    assert sorted(zlib.crc32((row.text or "").encode()) for row in placed) == sorted(zlib.crc32((text or "").encode()) for _, text, _ in rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in placed)
    total = sum(row.size for row in placed)
    for shard in range(5):
        own = [row for row in placed if row.shard == shard]
        assert sorted(row.slot for row in own) == list(range(len(own)))
        assert abs(sum(row.size for row in own) - total / 5) < 1500
    assert reshard(docs.limit(0), "file", 5).count() == 0


def test_languages_of_held_out_rows(spark):
    draw = random.Random(5)
    parts = {"en": ["the", "th", "ing", "and", "wh"], "de": ["sch", "ung", "der", "ei", "ß"], "fr": ["eau", "que", "é", "oi", "le"]}
    rows = [(k, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(40)), lang) for k in range(600) for lang in [draw.choice(list(parts))]]
    docs = spark.createDataFrame([*rows, (None, "123 !", None), (-1, None, "en"), (-2, "", "en")], "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 450"))
    found = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    assert sum(found[k].lang_pred == lang for k, _, lang in rows[450:]) >= 148
    assert {(found[k].lang_pred, found[k].score, found[k].accepted) for k in (None, -1, -2)} == {("und", 0.0, False)}
    assert learn_languages(docs.limit(0)) is None and identify_languages(docs, None).where("lang_pred <> 'und'").isEmpty()


def test_numbers_alone_have_no_language(spark):
    learned = [(k, "the quick fox and the dog" if k % 2 else "le renard et le chien", "en" if k % 2 else "fr") for k in range(40)]
    model = learn_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    found = identify_languages(spark.createDataFrame([(1, "½ 12"), (2, "² ①"), (3, "the fox")], SCHEMA), model).collect()
    assert [row.lang_pred for row in found] == ["und", "und", "en"]


def test_training_texts_are_the_first_of_the_whole_language(spark):
    rows = [(k // 2, "en" if k < 3000 else "de") for k in range(3010)] + [(None, "de"), (None, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string")
    hashed = docs.selectExpr("doc_id", "lang", "xxhash64(doc_id) AS h").distinct().collect()
    expected = {(r.doc_id, r.lang) for lang in ("en", "de") for r in sorted((r for r in hashed if r.lang == lang), key=lambda r: r.h)[:50]}
    found = [tuple(r) for r in first_by_hash(docs, 50).collect()]
    assert len(found) == len(expected) == 56 and set(found) == expected
