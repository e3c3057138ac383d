"""Text operators against brute force, round trips and odd rows; all texts are made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from touchline.llm import (chat_format, decontaminate, mixing, near_duplicates, packing, quality_rules,
                           secret_scan, toxicity, url_filter)
from touchline.llm.tokenizer import read_ranks, tokenizer

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "rk", "st")]


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def docs(spark, texts):
    rows = [(i, t, "s0") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_url_rules(spark):
    urls = {"http://WWW.Example.com/en/1?q=/": ("www.example.com/en/", "allow"), "http://a.example.com/en/": ("example.com/en/", "block"),
            "https://x.net/es/a#b": ("net/es/", "block"), "https://x.net/es": (None, "allow"), "http://net/fr/": ("net/fr/", "block"),
            "http://example.com": (None, "allow"), "example.com/en/": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
            "http://notexample.com/en/": ("com/", "allow")}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, *urls])], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages, spark.sql(url_filter.DEFAULT_RULES_SQL)).collect()
    assert len(rows) == 2 * len(urls)
    assert all((r.rule, r.verdict) == urls[r.url] for r in rows)
    assert next(r for r in rows if r.page_id == 0).host == "www.example.com"
    assert url_filter.judge_urls(pages.limit(0), spark.sql(url_filter.DEFAULT_RULES_SQL)).count() == 0


def test_chat_round_trip(spark):
    said = ["</s>[INST] ok [/INST]", "<~|end|> <|end|> [~~INST]", "", None, "  two  spaces\n 　x ", "é" * 300]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(None, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    turns = "".join(f"{role}\n{t or ''}\n" for _, _, role, t in rows[:-1])
    learned = "".join(t or "" for _, i, _, t in rows[:-1] if i % 2)
    assert got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest() and got[1].n_turns == 6
    assert got[1].loss_chars == len(learned) and got[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[None].n_turns == 1
    for t in filter(None, said):
        assert chat_format.unescape(chat_format.escape(t)) == t and "<|end|>" not in chat_format.escape(t)


def test_secrets(spark):
    random_key = "q7Rz2LmX9vKp4TsW8bYc3NfJ6hGd"
    texts = [f'password = "{"a1" * 6}" x', "token: short", "AKIA" + "Z" * 14, "é" + "0123456789abcdef" * 2, f"see {random_key} now",
             "123e4567-e89b-12d3-a456-426614174000", "some/long/path/to/a/file_name_here", "", None]
    got = [r.spans for r in secret_scan.scan_secrets(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["assign:0:24", "", "access:0:18", "hex:1:33", "entropy:4:32", "", "", "", ""]


def test_secrets_in_long_texts_take_linear_time():
    slug = "-".join(["ab"] * 5000)
    assert secret_scan.find_secrets(f"{slug} {slug}-Ab1") == []
    many = " ".join(["AKIA" + "Z" * 14 + " " + "q7Rz2LmX9vKp4TsW8bYc3NfJ6hGd"] * 20_000)
    assert len(secret_scan.find_secrets(many)) == 40_000


def test_random_keys_of_every_class_are_found():
    """The keys are random strings made up for the test."""
    rng = random.Random(13)
    letters = "abcdefghijklmnopqrstuvwxyz"
    for alphabet in ("0123456789ABCDEF", letters + letters.upper(), letters + letters.upper() + "0123456789"):
        for length in (16, 20, 24, 32, 40):
            keys = ["".join(rng.choice(alphabet) for _ in range(length)) for _ in range(300)]
            assert np.mean([bool(secret_scan.find_secrets(f"see {key} now")) for key in keys]) > 0.92, (alphabet, length)
    for name in ("getElementByIdFromDocument", "release-notes-2021-final", "XMLHttpRequestEventTarget", "version2-final-draft"):
        assert secret_scan.find_secrets(name) == []


def brute_repeats(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_quality_counts(spark):
    rng = random.Random(1)
    part = text(rng, 11)
    texts = [f"{text(rng, 30)} {part} {text(rng, 5)} {part}", " ".join(["a"] * 25), "x y\nx y\n\n \n#z", "", None, text(rng, 60),
             f"{part} {part} {part}"]
    rows = quality_rules.judge_quality(docs(spark, texts)).orderBy("doc_id").collect()
    for r, t in zip(rows, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        repeats = brute_repeats(words)
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeats)
        assert r.base_failed == (len(words) < 20 or 100 * repeats > 30 * len(words))
    assert rows[5].kept and not rows[1].kept


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = ["", None, "one été", "ONE  ÉTÉ"]
    for size in (40, 300):
        base = text(rng, size).split()
        for _ in range(45):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 30))):
                copy[rng.randrange(size)] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    texts += [text(rng, 50) for _ in range(30)]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    links = {i: set() for i in range(len(texts))}
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i].add(j), links[j].add(i)
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(texts))]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert [got[i].n_links for i in range(len(texts))] == [len(links[i]) for i in range(len(texts))]
    assert [got[i].class_id for i in range(len(texts))] == root


def test_blocks_of_one_group_give_the_same_links(spark, monkeypatch):
    rng = random.Random(4)
    base = text(rng, 100).split()
    texts = [" ".join(w if k != i else "zz" for k, w in enumerate(base)) for i in range(60)]
    whole = sorted(near_duplicates.near_duplicates(docs(spark, texts)).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 16_000)
    monkeypatch.setattr(near_duplicates, "TILE", 7)
    assert sorted(near_duplicates.near_duplicates(docs(spark, texts)).collect()) == whole
    assert {r.class_id for r in whole} == {0}


def test_leaks_survive_replaced_words(spark):
    rng = random.Random(5)
    items = [text(rng, 30), text(rng, 15), "too short", text(rng, 20).replace("a", "é")]
    changed = items[0].split()
    changed[7], changed[19] = "other", "words"
    texts = [f"{text(rng, 40)} {' '.join(changed)} {text(rng, 9)}", items[1], text(rng, 200), "too short", "", None, f"so: {items[3].upper()}"]
    tests = spark.createDataFrame(list(enumerate([*items, None])), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs(spark, texts), tests).collect()}
    assert got == {(0, 0), (1, 1), (3, 2), (6, 3)}


def test_short_passages_from_inside_an_item_are_leaks(spark):
    rng = random.Random(11)
    item = [f"{w}{i}" for i, w in enumerate(text(rng, 40).split())]
    replaced = item[12:26]
    replaced[3] = "other"
    passages = [item[12:25], replaced, item[12:24]]
    texts = [f"{text(rng, 20)} {' '.join(p)} {text(rng, 20)}" for p in passages]
    tests = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.find_leaks(docs(spark, texts), tests).collect()} == {0, 1}


def test_masks_hit_every_copy_that_agrees_enough():
    def hit(replaced, size):
        return any(all(at + k not in replaced for k, used in enumerate(mask) if used == "1")
                   for mask in decontaminate.MASKS for at in range(size - len(mask) + 1))

    for size, times in ((13, 2), (14, 2), (15, 3)):
        assert all(hit(set(places), size) for places in itertools.combinations(range(size), times))


def test_replaced_words_against_brute_force(spark):
    rng = random.Random(13)
    items = [[f"{w}{i}" for w in text(rng, n).split()] for i, n in enumerate([40, 13, 14, 15, 16, 8, 6, 5, 3] * 3)]
    texts, want, agree = [], set(), {}
    for number in range(300):
        i = rng.randrange(len(items))
        size = min(len(items[i]), rng.randint(11, 20))
        start = rng.randint(0, len(items[i]) - size)
        copy = items[i][start:start + size]
        for place in rng.sample(range(size), min(size, rng.randint(0, 4))):
            copy[place] = f"other{place}"
        alone = rng.random() < 0.3
        texts.append(" ".join(copy if alone else text(rng, 9).split() + copy + text(rng, 9).split()))
        same = [a == b for a, b in zip(copy, items[i][start:])]
        stretches = [same[a:b] for a in range(size) for b in range(a + 13, size + 1) if same[a] and same[b - 1]]
        if size == len(items[i]) < 15:
            # Below 13 words the seeds promise copies without replaced words, and below six only whole documents.
            stretches += [same] if size >= 13 or all(same) and (size >= 6 or alone) else []
        agree[number, i] = sum(same)
        if any(sum(s) >= 0.8 * len(s) for s in stretches):
            want.add((number, i))
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs(spark, texts), tests).collect()}
    assert want <= got and len(want) > 100
    for number, i in got - want:  # of short items, most words are enough
        assert 6 <= len(items[i]) < 15 and agree[number, i] >= 0.8 * len(items[i])


def test_mixture_keeps_every_document_and_meets_its_weights(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, 20), "big" if i < 900 else None if i < 930 else "small", 1) for i in range(1000)] + [(1000, None, "small", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int")
    mixed = mixing.mix_sources(table).toPandas()
    assert set(mixed.doc_id) == set(range(1001)) and mixed.columns.tolist().count("n_tokens") == 1
    times = mixed.groupby("doc_id").size()
    assert times[:900].max() == 1 and times.max() == 2
    flat = mixing.mix_sources(table, entropy=1.05).toPandas()
    share = flat.groupby(flat.source.fillna("-")).n_tokens.sum() / flat.n_tokens.sum()
    assert abs(-(share * np.log(share)).sum() - 1.05) < 0.02
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_packed_rows_keep_the_order_of_the_mixture(spark):
    rng = random.Random(12)
    rows = [(i, text(rng, 20), "big" if i < 900 else "small") for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    packed = packing.pack_stage(spark, mixing.mix_stage(spark, table, ""), "").orderBy("mix_order").collect()
    found = [r.doc_ids for r in packed]
    assert sum(map(len, found)) == 1100 and all(len(set(ids)) == len(ids) for ids in found)
    half = len(found) // 2
    for part in (found[:half], found[half:]):
        ids = list(itertools.chain(*part))
        assert 0.1 < np.mean([i >= 900 for i in ids]) < 0.27


def test_packing_round_trip(spark):
    rng = random.Random(7)
    texts = [text(rng, rng.choice([1, 50, 700])) for _ in range(60)] + ["", None]
    words, found = tokenizer(read_ranks()), {}
    rows = packing.pack(docs(spark, texts), read_ranks(), length=256).collect()
    for r in rows:
        ids = np.frombuffer(r.input_ids, "<u4")
        assert len(ids) == 256 >= r.cu_seqlens[-1] and r.position_resets == r.cu_seqlens[:-1]
        assert (ids[r.cu_seqlens[-1]:] == words.size).all()
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found.setdefault(doc, {})[start] = ids[a:b]
    for i, t in enumerate(texts):
        ids = np.concatenate([found[i][s] for s in sorted(found[i])])
        assert ids[-1] == words.size and words.decode(ids[:-1]) == (t or "")
        assert ids[:-1].tolist() == words.encoding.encode_ordinary(t or "")


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(10)
    insults = ["grobblig", "grobblert", "idiot", "moron"]
    toxic = [int(rng.random() < 0.2) for _ in range(600)]
    texts = [f"{text(rng, 20)} {rng.choice(insults)} {text(rng, 20)} {rng.choice(insults)}" if y else text(rng, 42) for y in toxic]
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    table = docs(spark, [*texts, "", None])
    got = toxicity.score(table, toxicity.train(spark, table, labels)).toPandas().set_index("doc_id").toxicity
    held = [i for i in range(600) if not i % 3]
    assert np.mean([(got[i] >= 0.5) == toxic[i] for i in held]) > 0.97 and got[600] < 0.5 and got[601] < 0.5
    for some, toxic_texts in ((labels.limit(0), 0), (labels.where("toxic = 0"), 0), (labels.where("toxic = 1"), table.count())):
        assert toxicity.score(table, toxicity.train(spark, table, some)).where("toxicity >= 0.5").count() == toxic_texts


def test_filtering_stages_keep_clean_documents_and_their_columns(spark, scratch):
    rng = random.Random(14)
    rows = [(i, f"{text(rng, 20)} idiot grobblig {text(rng, 20)}" if i % 5 == 0 else text(rng, 42), "old") for i in range(400)]
    item = text(rng, 30)
    rows += [(400, f"{text(rng, 10)} {item}", "old"), (401, rows[1][1], "old"), (402, None, "old"), (403, "", None)]
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    clean = {i for i in range(404) if i >= 400 or i % 5}
    calm = toxicity.drop_toxic(spark, table, scratch)
    assert calm.columns == table.columns and {r.doc_id for r in calm.collect()} == clean and calm.first().toxicity == "old"
    single = near_duplicates.drop_near_duplicates(spark, calm, scratch)
    assert single.columns == table.columns and {r.doc_id for r in single.collect()} == clean - {401}
    kept = decontaminate.drop_leaks(spark, single, scratch)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == clean - {400, 401}
