"""Each corpus operator against a brute-force version, the library it has to agree with, or held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import tracemalloc
from array import array

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from llm import bpe, components, decontamination, hamming, licenses, lines, neardup, quality, queries, sharding, unigram, urls

ODD = [None, "", " \n\t ", "word", "Ünïcode 中文 🙂", "a" * 5_000, "same text here", "same text here"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts):
    """Documents with a clashing column of another operator's output."""
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")


def prose(rng, n):
    return [rng.choice("river stone cloud amber ticket marble window quiet harbor lantern".split()) + str(rng.randrange(60)) for _ in range(n)]


def test_bpe_agrees_with_the_library(spark):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    texts = [*ODD, "Don't STOP<|endoftext|>now", "ΟΔΟΣ İstanbul", "tab\x1cx\x85y", "ab" * 400]
    for row in bpe.encode_and_decode(frame(spark, texts), vocabulary("word_bpe_49k.json")).collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded_text == library.decode(expected, skip_special_tokens=False)


def test_bpe_long_fragments_merge_like_short_ones():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.ForcedBoundaryBpe(file.read())
    for word in ("internationalisation", "aaaaaaa", "thththth"):
        assert encoder.merge([*word]) == encoder.merge_long([*word])
    assert array("i", encoder.encode("")[0]).tolist() == []


def test_unigram_counts_agree_with_the_library(spark):
    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    library = Tokenizer(models.Unigram(pieces, 0, True))
    library.normalizer = normalizers.Replace(" ", "▁")
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    rng = random.Random(3)
    texts = [*ODD, *("".join(rng.choice("thein ao  é中\n") for _ in range(40)) for _ in range(200))]
    counts = unigram.count_tokens(frame(spark, texts), path)
    assert counts.columns == ["doc_id", "text", "n_tokens"]
    for row in counts.collect():
        assert row.n_tokens == len(library.encode(row.text or "").ids), repr(row.text)


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = frame(spark, [*ODD, *map(str, range(1_000))])
    dealt = sharding.shuffle_into_shards(rows, 7, seed=5)
    found = {row.doc_id: (row.shard, row.slot) for row in dealt.collect()}
    assert len(found) == rows.count()
    sizes = [sorted(slot for shard, slot in found.values() if shard == part) for part in range(7)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    again = sharding.shuffle_into_shards(rows.repartition(9), 7, seed=5)
    assert {row.doc_id: (row.shard, row.slot) for row in again.collect()} == found
    assert sharding.shuffle_into_shards(rows.limit(0)).count() == 0


def test_hypergeometric_has_the_right_mean():
    rng = random.Random(1)
    drawn = [sharding.hypergeometric(30, 70, 20, rng) for _ in range(4_000)]
    assert abs(sum(drawn) / len(drawn) - 6) < 0.15 and min(drawn) >= 0 and max(drawn) <= 20


def test_urls_match_a_plain_rule_search(spark):
    blocked, allowed = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]
    texts = [
        None, "", "no scheme", "http://A.Example.NET/en/x?q=/de/", "http://example.net/fr/1", "http://example.net",
        "https://b.example.com/de/1#x", "https://example.com/de", "http://x.org/fr/", "http://notexample.com/de/", "a://b.net/://c.org/fr/",
        "http://a.org/" + "x/" * 20_000, "http://" + "w." * 5_000 + "example.com/de/", "http://a.example.com/de",
    ]
    pages = spark.createDataFrame(list(enumerate(texts)), "page_id bigint, url string")
    for row in urls.judge_urls(pages, blocked, allowed).collect():
        found = re.search(r"://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [
            rule for rule in blocked + allowed
            if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
        ]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, "block" if rule in blocked else "allow")


def test_cascade_is_exact_over_its_universe(spark):
    universe = [f"key{i}" for i in range(3_000)]
    keys = spark.createDataFrame([(universe[i : i + 10],) for i in range(0, 3_000, 10)], "keys array<string>")
    listed = spark.createDataFrame([(key,) for key in universe[::7]], "key string")
    cascade = urls.build_cascade(listed, keys)
    held = keys.select(F.explode("keys").alias("key")).where(cascade.holds(F.col("key"))).collect()
    assert sorted(row.key for row in held) == sorted(universe[::7])


def test_cascade_whose_later_levels_hold_one_key(spark):
    universe = [f"key{i}" for i in range(20)]
    keys = spark.createDataFrame([(universe,)], "keys array<string>")
    levels = []
    for i in range(5):
        listed = universe[i : i + 8]
        cascade = urls.build_cascade(spark.createDataFrame([(key,) for key in listed], "key string"), keys)
        held = keys.select(F.explode("keys").alias("key")).where(cascade.holds(F.col("key"))).collect()
        assert [row.key for row in held] == listed
        levels += cascade.levels[1:]
    assert any(len(level.packed) == 1 for level in levels)  # of few keys


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id bigint, url string")
    assert [row.verdict for row in urls.judge_urls(pages, [], []).collect()] == ["allow"]
    assert urls.judge_urls(pages.limit(0), ["net/"], []).count() == 0


def test_benchmark_windows_match_a_word_by_word_search(spark):
    rng = random.Random(4)
    items = [(1, " ".join(prose(rng, 30))), (2, "Two words"), (3, None), (10, " ".join(prose(rng, 13))), (4, "...")]
    passage = items[0][1].split()
    texts = [*ODD, f"Intro, {' '.join(passage[5:25]).upper()}!", "x TWO--words y", " ".join(prose(rng, 50)), " ".join(passage[:12])]
    found = decontamination.find_benchmark_passages(
        frame(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")
    )
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda text: word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    for row in found.collect():
        words, hit, hits = lower(row.text), set(), set()
        for item, text in items:
            own = lower(text)
            for window in {tuple(own[i : i + 13]) for i in range(max(1, len(own) - 12))} if own else ():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        hits.add(str(item))
        assert (row.n_words, row.n_hit, row.hit_items) == (len(words), len(hit), sorted(hits))
        assert len(lower(" ".join(row.text[s.start : s.end] for s in row.hit_spans) if hit else "")) == len(hit)


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(5)
    codes = [(i, rng.getrandbits(63) if i % 4 else 77) for i in range(300)] + [(999, None), (5, 12345)]
    rows = spark.createDataFrame(codes, "vec_id bigint, code bigint").where("vec_id <> 5 OR code = 12345")
    known = [(i, c) for i, c in codes if c is not None and (i != 5 or c == 12345)]
    found = {}
    for row in hamming.nearest_codes(rows.where("vec_id % 20 = 0"), rows, k=4).collect():
        found.setdefault(row.query, {})[row["rank"]] = (row.distance, row.neighbour)
    for query, code in ((i, c) for i, c in known if i % 20 == 0):
        nearest = sorted(((code ^ other).bit_count(), i) for i, other in known if i != query)[:4]
        assert [found[query][rank] for rank in range(1, 5)] == nearest


def test_training_needs_little_more_memory_than_its_sample(monkeypatch):
    monkeypatch.setattr(quality, "FEATURES", 1 << 10)
    rng = np.random.default_rng(12)
    rows = np.repeat(np.arange(2000, dtype=np.int32), 1000)
    features = rng.integers(0, 1 << 10, len(rows)).astype(np.int32)
    targets = rng.random(2000)
    tracemalloc.start()
    weights = quality.train_scorer(targets, rows, features, rounds=2)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert weights.any()
    assert peak < 1.2 * (rows.nbytes + features.nbytes)


def test_whole_words_are_remembered_once():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.ForcedBoundaryBpe(file.read())
    encoder.encode("the house and the garden")
    assert len(encoder.words) == 4
    assert not encoder.fragments


def test_lines_of_a_batch_are_parsed_together(monkeypatch):
    shared = "this sentence is in every one of them."
    texts = [f"{shared} text {i} has {'more ' * i}words of its own here." for i in range(4)] + [None, ""]
    first = lines.line_templates(np.frombuffer(texts[0].encode(), np.uint8), np.array([0, len(texts[0])]))["template"].view(np.int64)
    drops = [[{"template": int(template), "stays_in": 9, "rare": False}] for template in (0, *[first[0]] * 3)]
    kind = pa.list_(pa.struct([("template", pa.int64()), ("stays_in", pa.int64()), ("rare", pa.bool_())]))
    others, sketches = pa.array([9] * 4 + [None] * 2), pa.array([[0, 1]] * 4 + [None] * 2, pa.list_(pa.int32()))
    columns = [pa.array(texts), pa.array(drops + [None] * 2, kind), others, sketches]
    batch = pa.RecordBatch.from_arrays(columns, names=["text", "templates", "other", "sketch"])
    parsed = []
    monkeypatch.setattr(lines, "line_templates", lambda *of, parse=lines.line_templates: parsed.append(of) or parse(*of))
    (result,) = lines._drop(iter([batch]))
    assert result.column("text").to_pylist() == [texts[0], *(text.removeprefix(shared + " ") for text in texts[1:4]), None, ""]
    assert result.column("dropped_lines").to_pylist() == [0, 1, 1, 1, 0, 0]
    assert len(parsed) == 1


def test_words_that_come_again_are_encoded_once(monkeypatch):
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.ForcedBoundaryBpe(file.read())
    monkeypatch.setattr(bpe, "REMEMBERED", 20)
    merged = []
    monkeypatch.setattr(encoder, "merge", lambda symbols, merge=encoder.merge: merged.append("".join(symbols)) or merge(symbols))
    for i in range(100):
        encoder.encode("garden " + "x" * (i + 1))
    assert merged.count("garden</w>") == 1
    assert len(encoder.words) + len(encoder.older_words) <= 20


def test_near_duplicates_group_and_one_stays(spark):
    rng = random.Random(6)
    base, other = prose(rng, 200), prose(rng, 200)
    near = [*base[:100], "changed", *base[101:]]
    texts = [*ODD, " ".join(base), " ".join(near), " ".join(base), " ".join(other), " ".join(other[:100] + base[:100])]
    documents = frame(spark, texts)
    groups = {row.doc_id: row.group_id for row in neardup.near_duplicate_groups(documents).collect()}
    assert groups == {i: {7: 6, 9: 8, 10: 8}.get(i, i) for i in range(len(texts))}
    kept = neardup.drop_near_duplicates(documents.union(documents))
    assert sorted(row.doc_id for row in kept.collect()) == [i for i in range(len(texts)) if i not in (7, 9, 10)]
    assert neardup.near_duplicate_groups(documents.limit(0)).count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(10)
    base = prose(rng, 300)

    def edited(words, places):
        return [f"new{rng.randrange(10**6)}" if i in places else word for i, word in enumerate(words)]

    texts = [edited(base, {rng.randrange(300)}) for _ in range(60)]
    for _ in range(110):  # pairs that are just alike, and just not like the large group
        places = [place + rng.randrange(5) for place in rng.sample(range(5, 290, 10), 9)]
        one = edited(base, places[:5])
        texts += [one, edited(one, places[5:])]
    texts = [" ".join(words) for words in texts]
    sets = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        sets.append(neardup._shingles(data, np.array([0, len(data)]))[1:])
    slots = [(shingles % np.uint64(neardup.SLOTS)).astype(int) for shingles, _ in sets]
    idf = neardup.damped_idf(sum(np.bincount(np.unique(slot), minlength=neardup.SLOTS) for slot in slots), len(texts))
    weighted = [(shingles, times * idf[slot]) for (shingles, times), slot in zip(sets, slots, strict=True)]
    expected = list(range(len(texts)))
    for i, one in enumerate(weighted):
        for j in range(i):
            if expected[i] != expected[j] and neardup.weighted_jaccard(one, weighted[j]) >= neardup.SIMILARITY:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if group == high else group for group in expected]
    assert len(set(expected)) > 30
    groups = {row.doc_id: row.group_id for row in neardup.near_duplicate_groups(frame(spark, texts)).collect()}
    missed = [i for i in range(len(texts)) if groups[i] != expected[i]]
    assert not missed


def test_texts_too_different_from_all_others_are_not_compared_further(spark):
    rng = random.Random(11)
    base = prose(rng, 300)
    texts = [" ".join(base), " ".join([*base[:-1], "end"])]
    for i in range(40):  # each has a quarter of its shingles for itself
        texts.append(" ".join(f"own{i}" if at % 20 == 10 else word for at, word in enumerate(base)))
    wording = spark.createDataFrame([(i, text, float(len(set(zip(*(text.split()[k:] for k in range(5)))))))
                                     for i, text in enumerate(texts)], "key bigint, text string, weight double")
    members = wording.selectExpr("1L AS bucket", "key", "key AS root", "struct(1L AS met, key) AS place", "false AS led")
    ones = np.ones(neardup.SLOTS)
    left = neardup._still_open(members, wording, lambda: ones).collect()
    assert sorted(row.key for row in left) == [0, 1]


def test_shared_weights_agree_with_a_comparison_of_each_pair():
    rng = random.Random(12)
    base = prose(rng, 60)
    texts = ["one", "one", "again and " * 40, "again and " * 30]
    texts += [" ".join(rng.choice(base) if rng.random() < 0.03 else word for word in base) for _ in range(40)]
    idf = 1 + np.random.default_rng(1).random(neardup.SLOTS)
    shared, total = neardup.shared_weights(pa.array(texts), idf)
    sets = []
    for text in texts:
        (_, shingles, weights), = neardup._weighted(pa.array([text]), idf)
        sets.append((shingles, weights))
    for i, one in enumerate(sets):
        for j in range(i):
            assert shared[i, j] / (total[i] + total[j] - shared[i, j]) == pytest.approx(neardup.weighted_jaccard(one, sets[j]))


def test_a_large_group_is_compared_in_blocks_and_not_by_a_row_for_each_pair(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_TEXTS", 50)
    root = "CASE WHEN id < 300 THEN 0 WHEN id < 310 THEN 300 ELSE id END AS root"
    members = spark.range(400).selectExpr("1L AS bucket", "id AS key", root, "1D AS weight")
    members = members.union(spark.range(3).selectExpr("2L", "id", "id", "1D")).union(spark.range(3).selectExpr("3L", "id", "0L", "1D"))
    rows = neardup._blocks(members).collect()
    assert len(rows) < 400 * 400 / 50
    blocks = {}
    for row in rows:
        blocks.setdefault((row.bucket, row.low, row.high), set()).add(row.key)
    assert max(map(len, blocks.values())) <= 100
    assert [keys for (bucket, _, _), keys in blocks.items() if bucket != 1] == [{0, 1, 2}]
    met = {(one, two) for (bucket, _, _), keys in blocks.items() if bucket == 1 for one in keys for two in keys}
    assert all((one, two) in met for one in range(300, 400) for two in range(400))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(9)] + [(20, i) for i in range(21, 40)] + [(50, 50)]
    roots = {row.node: row.root for row in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {i: 0 for i in range(10)} | {i: 20 for i in range(20, 40)}


def test_recurring_lines_stay_once(spark):
    rng = random.Random(7)
    notice = "Visit page {} of our shop for more offers today."
    texts = [f"{' '.join(prose(rng, 30))}.\n{notice.format(i)}\n{' '.join(prose(rng, 30))}." for i in range(6)]
    cleaned = {row.doc_id: row for row in lines.drop_recurring_lines(frame(spark, [*ODD, *texts])).collect()}
    assert [cleaned[i].text for i in range(len(ODD))] == ODD
    changed = [cleaned[len(ODD) + i] for i in range(6)]
    assert sorted(row.dropped_lines for row in changed) == [0, 1, 1, 1, 1, 1]
    for row, text in zip(changed, texts, strict=True):
        first, _, last = text.split("\n")
        assert row.text == (text if row.dropped_lines == 0 else f"{first}\n{last}")


def test_passages_of_two_texts_stay_once(spark):
    rng = random.Random(8)
    sentences = lambda n: " ".join(" ".join(prose(rng, 11)).capitalize() + "." for _ in range(n))
    passage, short = sentences(5), sentences(4)
    texts = [f"{sentences(9)} {shared} {sentences(9)}" for shared in (passage, passage, short, short)]
    cleaned = {row.doc_id: row for row in lines.drop_recurring_lines(frame(spark, texts)).collect()}
    assert sorted(cleaned[i].dropped_lines for i in (0, 1)) == [0, 5]
    assert sum(passage in cleaned[i].text for i in (0, 1)) == 1
    assert [cleaned[i].text for i in (2, 3)] == texts[2:]


def test_short_texts_lose_passages_and_near_copies_stay_whole(spark):
    rng = random.Random(9)
    sentences = lambda n: [" ".join(prose(rng, 11)).capitalize() + "." for _ in range(n)]
    passage, article = sentences(6), sentences(30)
    texts = [" ".join(sentences(3) + passage) for _ in range(4)]
    texts += [" ".join(article), " ".join([*article[:12], *sentences(1), *article[13:]])]
    cleaned = {row.doc_id: row for row in lines.drop_recurring_lines(frame(spark, texts)).collect()}
    assert sorted(cleaned[i].dropped_lines for i in range(4)) == [0, 6, 6, 6]
    assert [cleaned[i].text for i in (4, 5)] == texts[4:]


def test_recurring_lines_match_a_plain_search(spark):
    rng = random.Random(14)
    openings = ["The committee of the old town hall met again", "Order 7 of shop 12 was sent to street 9"]
    endings = ["about the bridge.", "about the river.", "on day 3.", "on day 44.", "for good."]
    texts = [" ".join(f"{rng.choice(openings)} {rng.choice(endings)}" for _ in range(3)) + f" {' '.join(rng.choices(['amber', 'stone', 'quiet', 'harbor'], k=9))}." for _ in range(12)]
    texts += [f"{openings[0]} {word} today." for word in ("amber", "cobalt", "russet", "indigo")]  # alike in the first words only
    sentences = lambda text: re.findall(r"[^.]+\.", text)
    template = lambda line: tuple("#" if re.search("[0-9]", token) else token for token in line.split())
    homes = {}
    for key, text in spark.createDataFrame([(t,) for t in set(texts)], "t string").select(F.xxhash64("t"), "t").collect():
        for line in sentences(text):
            homes.setdefault(template(line), set()).add(key)
    keys = {row.t: row.key for row in spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.xxhash64("t").alias("key")).collect()}
    for row in lines.drop_recurring_lines(frame(spark, texts)).collect():
        text = texts[row.doc_id]
        kept = [line for line in sentences(text) if len(homes[template(line)]) < 3 or min(homes[template(line)]) == keys[text]]
        assert [line.strip() for line in sentences(row.text)] == [line.strip() for line in kept]


def test_lines_of_three_texts_are_counted_exactly(spark):
    notice = "Orders placed before noon leave our house today."
    texts = [f"{notice}\n{' '.join(prose(random.Random(i), 9))}" for i in range(400)]
    keys = {row.key & 4095: row.doc_id for row in frame(spark, texts).select("doc_id", F.xxhash64("text").alias("key")).collect()}
    alike = next(
        (row.doc_id, keys[row.key & 4095])
        for row in frame(spark, texts).select("doc_id", F.xxhash64("text").alias("key")).collect()
        if keys[row.key & 4095] != row.doc_id
    )
    third = next(i for i in range(400) if i not in alike)
    cleaned = lines.drop_recurring_lines(frame(spark, [texts[i] for i in (*alike, third)])).collect()
    assert sorted(row.dropped_lines for row in cleaned) == [0, 1, 1]


def test_quality_on_labels_it_has_not_seen(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", quality.is_unfit().alias("unfit"))
    unseen = quality.score_documents(documents, labels).join(labels, "doc_id").where(quality.held_out(F.col("doc_id")))
    right = {row.unfit: row.share for row in unseen.groupBy("unfit").agg(F.avg(F.expr("double(unfit = rejected)")).alias("share")).collect()}
    assert right[False] >= 0.98 and right[True] >= 0.8, right


def test_telling_words_count_however_common_they_are():
    rng = np.random.default_rng(11)
    targets = (np.arange(400) % 2).astype(float)
    telling, common = np.flatnonzero(targets), np.flatnonzero(rng.random(400) < 0.5)
    rows = np.concatenate([telling, common])
    features = np.repeat([1_000, 2_000], [len(telling), len(common)])
    weights = quality.train_scorer(targets, rows, features)
    assert weights[1_000] + weights[-1] > 1 > -1 > weights[-1] and abs(weights[2_000]) < 0.1


def test_few_labels_leave_fit_documents_alone(spark):
    rng = random.Random(12)
    texts = [" ".join(prose(rng, 40)) for _ in range(60)]
    documents = frame(spark, texts)
    unseen = documents.where(quality.held_out(F.col("doc_id"))).first().doc_id
    labels = spark.createDataFrame([(unseen, False)], "doc_id bigint, unfit boolean")
    scored = quality.score_documents(documents, labels).collect()
    assert len(scored) == 60 and not any(row.rejected or row.p_unfit != row.p_unfit for row in scored)


def test_weak_labels_train_the_scorer(spark):
    rng = random.Random(13)
    # Shouted texts, of which two labellers tell, share a word that only weak labels can connect with them.
    texts = [" ".join(prose(rng, 30)) for _ in range(300)] + ["! ".join(["zork", *prose(rng, 30)]).upper() for _ in range(60)]
    calm = "zork " + " ".join(prose(rng, 30))
    labels = spark.createDataFrame([(i, False) for i in range(40)], "doc_id bigint, unfit boolean")
    scored = {row.doc_id: row for row in quality.score_documents(frame(spark, [*texts, calm, calm.replace("zork ", "")]), labels).collect()}
    assert sum(scored[i].rejected for i in range(300, 360)) > 50 and not any(scored[i].rejected for i in range(300))
    assert scored[360].p_unfit > 2 * scored[361].p_unfit


def test_quality_of_odd_texts_without_labels(spark):
    scored = {row.doc_id: row for row in quality.score_documents(frame(spark, ODD)).collect()}
    assert len(scored) == len(ODD) and all(scored[i].rejected for i in range(3))
    assert quality.score_documents(frame(spark, []), None).count() == 0


def test_licenses_in_other_spellings(spark):
    text = (licenses.TEXTS / "MIT.txt").read_text()
    respelt = "Copyright (c) 1999 Somebody\n" + text.upper().replace("LICENSE", "Licence").replace(",", " ,")
    found = {row.doc_id: row for row in licenses.find_licenses(frame(spark, [*ODD, text, respelt, text + " But not on Sundays.", "x\nReleased under the MIT Licence\ny"])).collect()}
    n = len(ODD)
    assert [found[n + i].license for i in range(4)] == ["MIT", "MIT", None, None]
    assert found[n + 3].notices == ["MIT"] and found[0].digest is None and len(found) == n + 4


def test_common_licenses_in_other_wrappings(spark):
    names = ["Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-3-Clause", "CC0-1.0", "ISC"]
    texts = [(licenses.TEXTS / f"{name}.txt").read_text() for name in names]
    isc = texts[-1].replace("provided that the above copyright notice", "provided that the above\ncopyright notice")
    apache = texts[0].replace("\n      (c) You must retain", " (c) You must retain").partition("END OF TERMS")[0]
    assert isc != texts[-1] and "(c) You must" in apache
    found = {row.doc_id: row.license for row in licenses.find_licenses(frame(spark, [*texts, isc, apache])).collect()}
    assert [found[i] for i in range(len(found))] == [*names, "ISC", "Apache-2.0"]


@pytest.mark.parametrize("query", [queries.benchmark_passages, queries.document_shards, queries.encoded_documents])
def test_queries_return_each_document_once(spark, query):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ids = [row.doc_id for row in query(spark, folder).collect()]
    assert len(ids) == len(set(ids)) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0c442")
