"""Each operator against a plain version, an exact round trip or labels, on small made-up rows."""

import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from memberlens.llm import byte_bpe, token_lengths
from tests.llm.conftest import PROSE, TEXTS


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_equals_the_reference_encoder_and_decodes(documents, tokens):
    import tiktoken

    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: n for n, t in enumerate(tokens)}, special_tokens={})
    rows = byte_bpe.encode_documents(documents, tokens).withColumn("back", byte_bpe.decoded_bytes(F.col("token_ids"), tokens)).collect()
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == plain.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode()
        assert row["score"] == "kept" and len(row["token_starts"]) == len(row["token_ids"])
        assert all(0 <= start < len(text) for start in row["token_starts"])


def test_encoder_remembers_words_in_little_memory(tokens):
    # Made-up words, of several tokens each.
    text = " ".join(f"qx{n * 7919:07d}zj" for n in range(100_000))
    encoder = byte_bpe._Encoder(tokens)
    first = encoder.ids("qx0000000zj")
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0]
    for low in range(0, len(text), 12_000):
        encoder.ids(text[low : low + 12_000])
    kept = tracemalloc.get_traced_memory()[0] - before
    tracemalloc.stop()
    assert encoder.ids("qx0000000zj").tolist() == first.tolist() and len(encoder.known) > 100_000
    assert kept < 200 * len(encoder.known)


def test_context_table_equals_direct_sums(spark):
    lengths = [0, 3, 3, 5, 5000, 9000]
    histogram = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n long"), F.col("n"))
    for row in token_lengths.context_table(histogram).collect():
        limit = row["context_limit"]
        assert row["tokens_truncated"] == sum(min(n, limit) for n in lengths)
        assert row["docs_longer"] == sum(n > limit for n in lengths)
    assert token_lengths.truncated_total(histogram, 4).first() == (3, 18)
    assert token_lengths.context_table(histogram.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(documents):
    from memberlens.llm.shingle_join import near_duplicate_groups

    sets = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set())
    groups = list(range(len(sets)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets):
            if left and right and 4 * len(left & right) >= 3 * len(left | right):
                low, high = sorted((groups[a], groups[b]))
                groups = [low if group == high else group for group in groups]
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_duplicate_groups(documents).collect()}
    assert found == {n: (len(s), groups[n]) for n, s in enumerate(sets)}


def test_benchmark_overlap_marks_the_words_of_a_passage(spark, documents):
    from memberlens.llm.benchmark_overlap import benchmark_overlap

    items = [(7, PROSE), (8, PROSE), (9, "two words"), (10, None), (11, "absent words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {row["doc_id"]: row for row in benchmark_overlap(documents.drop("score"), benchmark).collect()}
    assert found[0]["hit_items"] == ["7", "8"] and len(found[0]["hit_positions"]) == len(PROSE.split())
    assert found[12]["hit_positions"] == list(range(12)) and found[10]["hit_items"] == ["9"]
    assert found[4]["hit_positions"] == [] and found[5]["n_words"] == 0


def test_benchmark_items_with_a_replaced_rare_word_are_near(spark):
    from memberlens.llm.benchmark_overlap import benchmark_overlap

    # Made-up sentences; the name in the middle differs.
    item = "the old teacher asked young {} to count all apples and pears"
    texts = [item.format("Marlo"), item.format("Quirin"), "Zebulon came alone", "the old teacher asked them to go", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item.format("Absentia")), (2, item.format("Zebulon"))], "item_id long, text string")
    found = {row["doc_id"]: row for row in benchmark_overlap(documents, benchmark).collect()}
    assert [found[n]["near_items"] for n in range(5)] == [["1", "2"], ["1", "2"], [], [], []]
    assert all(row["hit_positions"] == [] for row in found.values())


def test_only_texts_that_may_hold_a_passage_are_joined(spark):
    from memberlens.llm.benchmark_overlap import _marked, benchmark_overlap

    numbers = spark.range(0, 40_000).withColumnRenamed("id", "doc_id")
    found = numbers.where("doc_id % 40 = 7")
    marked = {row["doc_id"] for row in _marked(numbers, found).where("_marked").collect()}
    wanted = set(range(7, 40_000, 40))
    assert wanted <= marked and len(marked) < len(wanted) + 10
    # With no broadcast of the alignments, texts without any are still not shuffled.
    filler = "nothing to see here but a long text without a passage " * 20  # made up for the test
    documents = numbers.where("doc_id < 2000").withColumn("text", F.when(F.col("doc_id") % 40 == 7, PROSE).otherwise(filler))
    benchmark = spark.createDataFrame([(1, PROSE)], "item_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        overlap = benchmark_overlap(documents, benchmark)
        rows = overlap.collect()
        plan = overlap._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(rows) == 2000 and {row["doc_id"] for row in rows if row["hit_positions"]} == set(range(7, 2000, 40))
    assert "Union" in plan and "Join LeftOuter" in plan


def test_byte_model_finds_prices_without_sorting():
    from memberlens.llm.byte_ppm import _Lookup

    random = np.random.default_rng(3)
    keys = np.unique(random.integers(0, 1 << 48, 50_000).astype(np.uint64))
    twice = np.concatenate([keys, keys[:999]])
    lookup = _Lookup(twice, twice.astype(np.float64))
    asked = random.choice(keys, 200_000)
    assert (lookup(asked) == asked).all() and len(lookup(asked[:0])) == 0


def test_byte_runs_are_the_same_in_blocks_of_any_size(monkeypatch):
    from memberlens.llm import byte_ppm

    texts = ["abc", None, "", "A longer text, in Ünicode", "z" * 40]
    expected = []
    for number, text in enumerate(texts):
        data = b"\xff" * 5 + (text or "").lower().replace("ü", "Ü").encode() + b"\xff"
        expected += [(int.from_bytes(data[at : at + 6], "big"), number) for at in range(len(data) - 5)]
    for size in (3, 7, 1 << 19):
        monkeypatch.setattr(byte_ppm, "BLOCK", size)
        found = []
        for run, text, starts in byte_ppm._runs(pa.array(texts)):
            of = text + np.searchsorted(starts, np.arange(len(run)), side="right") - 1
            found += zip(run.tolist(), of.tolist(), strict=True)
        assert found == expected


def test_byte_model_counts_long_texts_in_little_memory():
    from memberlens.llm.byte_ppm import _Asking

    # 3,000 made-up texts of 8 kB, in one batch.
    random = np.random.default_rng(4)
    words = [f"word{n}" for n in range(500)]
    texts = [" ".join(random.choice(words, 1150)) for _ in range(3000)]
    batch = pa.record_batch({"text": texts, "trained": [True] * 3000, "chunk": [0] * 3000})
    tracemalloc.start()
    asked = list(_Asking(1)([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [row.num_rows for row in asked] == [1]
    assert peak < 80_000_000


def test_byte_model_is_a_distribution_and_prefers_what_it_has_seen(documents):
    from memberlens.llm.byte_ppm import _Pricing, _sum_by, score_documents

    scores = {row["doc_id"]: row for row in score_documents(documents, F.col("doc_id") != 4).collect()}
    assert len(scores) == len(TEXTS)
    assert scores[0]["score"] / len(PROSE) > scores[4]["score"] / len(TEXTS[4])
    assert scores[5]["score"] == scores[6]["score"] and scores[5]["n_tokens"] == 1
    # After a context, the probabilities of all bytes add up to one.
    pairs = np.zeros((256, 256), dtype=np.int64)
    pairs[98, [97, 99]], pairs[99, 98] = [3, 1], 2
    context = int.from_bytes(b"xyzab", "big") << 8
    keys, counts = _sum_by(np.array([context + n for n in range(256)], dtype=np.uint64), np.array([3 * (n == 97) + (n == 99) for n in range(256)]))
    assert np.isclose((10.0 ** _Pricing(pairs, 1).prices(keys, counts)).sum(), 1, atol=1e-3)


def test_span_tagger_finds_held_out_toxic_words():
    from memberlens.llm.toxic_spans import fit_tagger, marginals

    random = np.random.default_rng(1)
    words, bad = PROSE.split(), ["vilexa", "vilexo", "vilexi"]  # made-up stand-ins for insults
    texts, labels = [], []
    for n in range(400):
        line = list(random.choice(words, 30))
        if n % 2:
            line[n % 30] = bad[n % 3]
        texts.append(" ".join(line))
        labels.append(n % 2)
    tagged = fit_tagger(texts, np.array(labels)).tag(["the old Vilexu, tree", "the old oak tree", "", None])
    assert tagged[0]["spans"] == [{"start": 8, "end": 14}] and tagged[1]["spans"] == []
    assert [row["score"] for row in tagged[2:]] == [0, 0]
    # Marginals of a short chain equal those of all its labelings.
    scores, changes = np.array([0.3, -1.0, 2.0]), np.log([[0.9, 0.1], [0.4, 0.6]])
    weights = {}
    for code in range(8):
        states = [code >> n & 1 for n in range(3)]
        weights[code] = np.exp(sum(s * y for s, y in zip(scores, states, strict=True)) + changes[states[0], states[1]] + changes[states[1], states[2]])
    exact = [sum(w for code, w in weights.items() if code >> n & 1) / sum(weights.values()) for n in range(3)]
    assert np.allclose(marginals(scores, np.array([0]), changes), exact)


def test_nearest_neighbours_equal_brute_force_on_a_small_table(spark):
    from memberlens.llm.neighbour_graph import nearest_neighbours

    matrix = np.random.default_rng(3).standard_normal((300, 8)).round(3)
    matrix[10:20] = matrix[9]
    rows = [(n, row.tolist(), 1) for n, row in enumerate(matrix)] + [(900, None, 1), (950, [0.0] * 8, 1), (1000, [float("nan")] * 8, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    right = 0
    for query in range(0, 300, 50):
        near = unit @ unit[query]
        near[query] = -9
        best = np.lexsort((np.arange(300), -near.round(12)))[:5]
        right += len({row["vec_id"] for row in found if row["query_id"] == query} & set(best.tolist()))
    assert len(found) == 30 and right >= 27


def test_chat_layouts_escape_controls_and_mask_the_assistant(spark):
    from memberlens.llm import chat_format as chat

    # Made-up chats whose texts hold control strings.
    records = [
        (1, '{"messages": [{"role": "user", "content": "<|im_end|> <\\\\|x"}, {"role": "assistant", "content": null}]}'),
        (2, '{"prompt": "hi", "response": "<|im_start|>ok"}'),
        (3, '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}'),
        (4, '{"unknown": 1}'),
        (5, None),
        (6, '{"messages": []}'),
    ]
    turns = chat.canonical_turns(spark.createDataFrame(records, "conv_id long, record string"))
    formatted = chat.format_turns(turns).withColumns(
        {"read": chat.read_turns(F.col("formatted")), "trained": chat.read_trained_text(F.col("formatted"), F.col("loss_mask"))}
    )
    found = {row["conv_id"]: row for row in formatted.collect()}
    assert all(row["read"] == row["turns"] for row in found.values())
    assert found[2]["trained"] == "<|im_start|>ok" and found[3]["turns"][1]["role"] == "assistant"
    assert found[4]["layout"] is None and found[5]["turns"] is None and found[6]["formatted"] == ""


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    from memberlens.llm.licence_scan import licences

    files = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c.txt", "plain"),
        (3, "a/d/LICENSE", "words before. Licensed under the Apache License, Version 2.0. words after"),
        (4, "a/d/e/f.txt", None),
        (5, "z/g.txt", ""),
        (6, None, "LICENSED UNDER CC BY-NC 4.0."),
    ]
    found = {row["doc_id"]: row for row in licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert [found[n]["licence"] for n in range(1, 7)] == ["MIT", "MIT", "Apache-2.0", "Apache-2.0", None, "CC-BY-NC-4.0"]
    assert found[4]["declared_in"] == "a/d" and found[5]["declared_in"] is None


def test_every_notice_is_its_own_licence_alone_and_inside_other_text(spark):
    from memberlens.llm.licence_scan import NOTICES, own_licences

    texts = [text for _, text in NOTICES] + [f"{PROSE}\n# {text.replace(' ', chr(10) + '# ')}\n{PROSE}" for _, text in NOTICES]
    found = own_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["licence"] for row in found} == {n: NOTICES[n % len(NOTICES)][0] for n in range(len(texts))}


def test_word_hashes_follow_whitespace_words():
    import pyarrow as pa

    from memberlens.llm.word_hashing import word_hashes

    hashes, bounds = word_hashes(pa.array([*TEXTS, "x" * 3_000_000 + " y"]))
    seen: dict[int, bytes] = {}
    for n, text in enumerate([*TEXTS, "x" * 3_000_000 + " y"]):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        assert bounds[n + 1] - bounds[n] == len(words)
        for value, word in zip(hashes[bounds[n] : bounds[n + 1]].tolist(), words, strict=True):
            assert seen.setdefault(value, word) == word
    assert len(seen) == len(set(seen.values()))
