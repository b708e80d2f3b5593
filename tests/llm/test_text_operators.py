"""Text operators against brute force, round trips and held-out accuracy."""

import array
import hashlib
import itertools
import json
import os
import random
import re
import tempfile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from limnoframe.llm import (archive, chat, decontamination, language, packing, repetition, secrets, sharding,
                            similarity, toxicity)

WORDS = {"aa": ["kelo", "mira", "tosu", "vani", "pelu", "sora"], "bb": ["brunk", "schtal", "gruft", "dorn", "klamp", "wuchs"]}


def words(rng, n, lang="aa"):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "n", "st"]) + str(rng.randrange(50) or "") for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and repeated rows, a long text, and columns named like the
    operators' own."""
    rng = random.Random(1)
    long = words(rng, 60_000)
    rows = [(1, None), (2, ""), (3, "  \n\t "), (4, words(rng, 40)), (5, words(rng, 40)), (5, "twice the same id"),
            (6, long), (7, long), (8, "ÄÖ 漢字 \U0001F600 \x00 end"), (9, "!!! ???"), (None, "no id"), (4, None)]
    rows += [(10, "same words here again and again")] * 3
    return (spark.createDataFrame(rows, "doc_id long, text string")
            .select("*", *(F.lit(i).alias(c) for i, c in enumerate(
                ("score", "shard", "slot", "length", "start", "node", "root", "content", "kept", "size", "piece")))))


def test_odd_rows_and_empty_tables(spark, odd_docs):
    labels = spark.createDataFrame([(4, 1), (5, 0), (99, 1), (None, 0)], "doc_id long, label int")
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "short")], "item_id long, text string")
    none = odd_docs.limit(0)
    for docs, n in ((odd_docs, odd_docs.count()), (none, 0)):
        tagger = secrets.fit_secret_tagger(docs)
        model = language.fit_language_model(docs.withColumn("lang", F.when(F.col("doc_id") > 3, "aa")))
        one_per_row = [
            language.identify_language(docs, model), toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
            repetition.repetition_rules(docs), secrets.find_secrets(docs, tagger), secrets.redact_secrets(docs, tagger),
            similarity.similar_documents(docs),
            sharding.place_in_shards(docs.select("doc_id", "text"), "doc_id", sharding.even_tree(1, 2, 2))]
        assert [df.count() for df in one_per_row] == [n] * len(one_per_row)
        assert decontamination.find_passages(docs, benchmark).count() == 0
        assert repetition.drop_repetitive(docs).columns == docs.columns
    undecided = {r["doc_id"] for r in one_per_row[0].where("lang_pred = 'und'").collect()}
    assert undecided == set()
    found = language.identify_language(odd_docs, language.fit_language_model(odd_docs.withColumn("lang", F.lit("aa"))))
    assert {r["doc_id"] for r in found.where("lang_pred = 'und'").collect()} == {1, 2, 3, 4, 9}


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, 12, lang), lang) for i in range(300) for lang in WORDS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 200"))
    held = docs.where("doc_id >= 200").withColumn("doc_id", F.concat("lang", F.col("doc_id").cast("string")))
    got = language.identify_language(held, model).collect()
    assert all(r["doc_id"].startswith(r["lang_pred"]) and 0.5 < r["score"] <= 1 for r in got)
    # No word of this text was seen, only parts of words.
    unseen = spark.createDataFrame([(1, "schtalgruftig")], "doc_id long, text string")
    assert language.identify_language(unseen, model).first()["lang_pred"] == "bb"


def test_toxicity_learns_a_pair_of_terms(spark):
    """Made-up labels: only both terms together are toxic."""
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        extra = rng.choice([[], ["zorgle"], ["plimfolk"], ["zorgle", "plimfolk"]])
        rows.append((i, " ".join(rng.sample(WORDS["aa"] * 3, 8) + extra), int(len(extra) == 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 2000"), docs)
    got = toxicity.score_toxicity(docs.where("doc_id >= 2000"), model).join(docs, "doc_id").collect()
    assert sum((r["score"] > 0.5) == r["label"] for r in got) > 0.98 * len(got)


def test_toxicity_finds_rare_pairs_of_usual_terms(spark):
    """Made-up labels: under 1 % of the texts are toxic, those that have both an
    insult and a group. Groups are usual in clean texts, insults not rare."""
    rng = random.Random(21)
    insults, groups = ([f"{stem}{c}le" for c in "abcdefgh"] for stem in ("zorg", "folk"))
    rows = []
    for i in range(16_000):
        extra = [rng.choice(w) for w, share in ((insults, 0.08), (groups, 0.12)) if rng.random() < share]
        rows.append((i, " ".join([*words(rng, rng.randrange(10, 50)).split(), *extra]), int(len(extra) == 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 12000"), docs)
    got = toxicity.score_toxicity(docs.where("doc_id >= 12000"), model).join(docs, "doc_id").collect()
    caught = sum(r["score"] >= 0.3 and r["label"] for r in got)
    assert caught >= 0.9 * sum(r["label"] for r in got) and caught >= 0.9 * sum(r["score"] >= 0.3 for r in got)


def repeats(text):
    w, places = re.findall(r"[^\x20\x09-\x0D]+", text), {}
    for i in range(len(w) - 7):
        places.setdefault(tuple(w[i:i + 8]), []).append(i)
    covered = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(8)}
    longest = max((next((k for k in range(len(w)) if b + k >= len(w) or w[a + k] != w[b + k]), 0)
                   for a in range(len(w)) for b in range(a + 1, len(w))), default=0)
    return len(w), len(covered), longest


def test_repeats_equal_brute_force():
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab \n") for _ in range(rng.randrange(120))) for _ in range(400)]
    found = repetition._measure(texts)
    for i, text in enumerate(texts):
        assert tuple(int(found[c][i]) for c in ("n_words", "n_repeat_words", "longest_repeat")) == repeats(text)


def test_passages_with_edits_are_found_where_they_are(spark):
    rng = random.Random(5)
    items = [(i, words(rng, 30)) for i in range(20)]
    rows, want = [], {}
    for i in range(60):
        item = items[i % 20][1]
        if i >= 20:  # a few characters changed
            for _ in range(i // 20 * 4):
                at = rng.randrange(len(item))
                item = item[:at] + rng.choice(["", "x", "yz"]) + item[at + 1:]
        before = words(rng, 50, "bb") + ".\n "
        rows.append((i, before + item.upper() + ", " + words(rng, 50, "bb")))
        want[i] = (i % 20, len(before))
    rows += [(100 + i, words(rng, 400)) for i in range(20)]
    got = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: r["item_id"] for r in got} == {d: i for d, (i, _) in want.items()}
    assert all(abs(r["start"] - want[r["doc_id"]][1]) <= 12 for r in got)
    assert all(r["edits"] == 0 for r in got if r["doc_id"] < 20)


def test_shards_move_only_where_weights_change(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "k")
    tree = sharding.even_tree(2, 3, 4)
    grown = [*tree, sharding.Shard("new", "new", 24)]
    heavier = [sharding.Shard(s.region, s.rack, s.number, 3.0 if s.number == 0 else 1.0) for s in tree]
    rows = keys.select("k", *(sharding.shard_of(F.col("k"), t).alias(n) for t, n in ((tree, "a"), (grown, "b"), (heavier, "c")))).collect()
    assert {r["b"] for r in rows if r["a"] != r["b"]} == {24}
    assert all(r["c"] < 12 for r in rows if r["a"] != r["c"] and r["a"] >= 12)
    sizes = [sum(r["c"] == i for r in rows) for i in range(24)]
    assert 2 < sizes[0] / (sum(sizes[12:]) / 12) < 4
    placed = sharding.place_in_shards(keys, "k", tree).groupBy("shard").agg(
        F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("d")).collect()
    assert all((r["low"], r["high"], r["d"]) == (0, r["n"] - 1, r["n"]) for r in placed)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5), min_size=1, max_size=6), st.integers(30, 40))
@settings(max_examples=60, deadline=None)
def test_windows_are_filled_as_well_as_possible(counts, capacity):
    sums = {max(counts)}
    for length, n in counts.items():
        sums = {s + k * length for s in sums for k in range(n + 1 - (length == max(counts)))}
    chosen = packing.fill_window(counts, capacity)
    assert all(n <= counts[length] for length, n in chosen.items())
    assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= capacity)


def test_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(6)
    texts = [words(rng, n) for n in (1, 700, 3000, 5, 90, 91, 400)] + [None, "", "Ä \x1c\x85 漢字  \n\n it's <|endoftext|> ²½"]
    texts += ["<|endoftext|>", "a  <|endoftext|>  b <|endoftext|><|endo", "x" + " " * 2_000_000 + "y", "\n\t" * 9_000 + "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.tokenize(docs, folder)
    rows = packing.pack(pieces).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = array.array("I", b"".join(r["ids"] for r in own)).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    windows = {}
    for r in rows:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in windows.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 1024


def grams(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_classes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PART_TEXTS", 7)  # so that one group is compared in parts
    rng = random.Random(7)
    texts = []
    for group in range(12):
        base = words(rng, 120).split()
        for _ in range(25 if group == 0 else 3):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(120)] = "edit" + str(rng.randrange(999))
            texts.append(" ".join(own))
    texts += [texts[0].upper() + "!", texts[0], "one two", "one two", None, "", "..."]
    got = {r["doc_id"]: r for r in similarity.similar_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = [grams(t) for t in texts]
    alike = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    root = list(range(len(texts)))
    for i in range(len(texts)):
        assert got[i]["n_links"] == len({frozenset(s) for s in sets if s != sets[i] and alike(sets[i], s)})
        for j in range(i):
            if alike(sets[i], sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert {i: r["class_id"] for i, r in got.items()} == dict(enumerate(root))


def test_secrets_and_their_redaction(spark):
    """All credentials here are made up."""
    rng = random.Random(8)
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"{words(rng, 30)} {rng.choice(['password', 'Token', 'api_key'])} = \"{hexes(24)}\" {words(rng, 30)}") for i in range(300)]
    rows += [(1000, f"x AKIA{'Q7' * 8} y {hexes(40)} z"), (1001, "secret: short"), (1002, f"passphrase = \"{hexes(24)}\" kelo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = secrets.fit_secret_tagger(docs.where("doc_id < 1002"))
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]]
             for r in secrets.find_secrets(docs, tagger).collect()}
    assert all([k for k, _, _ in found[i]][:1] == ["assign"] for i in range(300))
    assert found[1000] == [("access", 2, 22), ("hex", 25, 65)] and found[1001] == []
    assert [k for k, _, _ in found[1002]] == ["tagged"]  # no fixed pattern knows this word
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs, tagger).collect()}
    assert clean[1000] == "x [secret] y [secret] z" and clean[1001] == "secret: short"


def test_secrets_of_any_form_are_redacted_whole(spark):
    """All credentials here are made up."""
    rng = random.Random(9)
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"{words(rng, 30)} {rng.choice(['password=', 'token = ', 'api_key: '])}{hexes(24)} {words(rng, 30)}"
             if i % 3 == 0 else words(rng, 60)) for i in range(600)]
    tagger = secrets.fit_secret_tagger(spark.createDataFrame(rows, "doc_id long, text string"))
    hidden = ["passphrase = \"correcthorsebattery\"", "pwd: hunter22", "Bearer 550e8400-e29b-41d4-a716-446655440000",
              "credential = \"abcd-efgh-ijkl\""]
    texts = [f"{words(rng, 20)} {h} {words(rng, 20)}" for h in hidden]
    plain = [words(rng, 60) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts + plain)), "doc_id long, text string")
    clean = [r["text"] for r in secrets.redact_secrets(docs, tagger).orderBy("doc_id").collect()]
    for text, own, secret in zip(texts, clean, ("correcthorsebattery", "hunter22", hidden[2][7:], "abcd-efgh-ijkl")):
        assert own == text.replace(secret, "[secret]")
    assert clean[len(texts):] == plain


def test_tags_are_the_best_of_all():
    """The tags found part by part score as high as any others."""
    rng = np.random.default_rng(10)
    tokens = secrets.Tokens(["a b", "", "c 1 d"])
    model = secrets.RandomField(rng.normal(size=(1 << 18, 3)), rng.normal(size=(3, 3)))
    model.move[0, 2] = -1e9
    free = np.flatnonzero(~tokens.border)
    emit = model.emit[tokens.features].sum(axis=0)

    def score(tags):
        return emit[np.arange(len(tags)), tags].sum() + model.move[np.r_[0, tags[:-1]], tags].sum()

    best = -np.inf
    for own in itertools.product(range(3), repeat=len(free)):
        tags = np.zeros(len(tokens.start), int)
        tags[free] = own
        best = max(best, score(tags))
    assert abs(score(model.tag(tokens).astype(int)) - best) < 1e-3


def test_archive_round_trip_in_chunks(spark):
    big = "ä\r\nWARC/1.1\r\n\r\n" * 900
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "http://c", big), (4, "http://d", None), (5, "http://e", "same"),
            (6, "http://f", "same"), (7, "http://g", "end\n")]
    path = os.path.join(tempfile.mkdtemp(prefix="archive-"), "out")
    archive.write_archive(spark.createDataFrame(rows, "k long, u string, p string"), path, "k", "u", "p", chunk_bytes=1000)
    got = archive.read_archive(spark, path).collect()
    for k, _, text in rows:
        own = sorted((r for r in got if r["record_id"] == f"<urn:record:{k}>"), key=lambda r: r["chunk"])
        data = (text or "").encode()
        assert (own[-1]["bytes_so_far"], own[-1]["sha1_so_far"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert own[-1]["last"] and own[-1]["intact"] and not any(r["last"] for r in own[:-1])
        if k in (1, 2):
            assert [(r["record_type"], r["refers_to"]) for r in own] == [("revisit", "<urn:record:3>")]
        else:
            assert b"".join(r["data"] for r in own) == data and all(len(r["data"]) <= 2000 for r in own)
    assert sum(r["record_id"] == "<urn:record:3>" for r in got) > 10


PARTS = st.lists(st.sampled_from(["<", "[", "|", "\\", "/s>", "s>", "INST]", "/INST]", "<SYS>>", "</SYS>>", "im_end|>", "\n", "a"]), max_size=12)


def test_control_strings_survive(spark):
    samples = []
    given(PARTS.map("".join))(settings(max_examples=300, database=None)(lambda t: samples.append(t)))()
    turns = spark.createDataFrame([(i, t, t) for i, t in enumerate(samples)], "i int, role string, text string")
    for r in chat.render_turns(turns).collect():
        assert chat.read_turn(r["formatted"]) == (r["role"], r["text"])
        inner = r["formatted"][len(chat.TURN_START):-len(chat.TURN_END)]
        assert not re.search(r"<\||</?s>|\[/?INST\]|<</?SYS>>", inner)


def test_other_fields_do_not_hide_a_layout(spark):
    """The chat turns here are made up."""
    rows = [(1, '{"id": 7, "source": {"name": "x"}, "messages": [{"role": "user", "content": "hi", "name": "y"}]}'),
            (2, '{"id": 8, "messages": []}'), (3, '{"messages": ["hi"]}')]
    got = chat.canonical_turns(spark.createDataFrame(rows, "k long, record string"), "record").collect()
    assert sorted((r["k"], r["role"], r["text"]) for r in got) == [(1, "user", "hi"), (3, None, None)]


def test_turns_of_mixed_layouts_are_kept(spark):
    """The chat turns here are made up."""
    hi = {"role": "user", "content": "hi"}
    records = [
        ({"prompt": "hi", "messages": [hi]}, [("user", "hi")]),
        ({"system": "be brief", "conversations": [{"from": "human", "value": "hi"}]}, [("system", "be brief"), ("user", "hi")]),
        ({"messages": [{"role": "user", "content": [{"type": "text", "text": "see"}, {"type": "image", "url": "x"}, "this"]}]},
         [("user", "see\n\nthis")]),
        ({"messages": [hi, {"role": "assistant", "call": {"name": "f"}}]}, [("user", "hi"), ("assistant", "")]),
        ({"conversations": [hi]}, [("user", "hi")]), ({"prompt": "p", "completion": "c", "score": 1}, [("user", "p"), ("assistant", "c")])]
    rows = [(i, json.dumps(r), "old", 5) for i, (r, _) in enumerate(records)]
    out = chat.canonical_turns(spark.createDataFrame(rows, "k long, record string, text string, position int"), "record")
    assert out.columns == ["k", "position", "role", "text", "layout", "fingerprint"]
    got = {}
    for r in out.orderBy("k", "position").collect():
        got.setdefault(r["k"], []).append((r["role"], r["text"]))
    assert got == {i: turns for i, (_, turns) in enumerate(records)}


def test_conversation_digests_equal_a_plain_loop(spark):
    """The chat turns here are made up."""
    rows = [(1, 0, "user", "a\nb</s>"), (1, 1, "assistant", "[INST] é"), (2, 0, "assistant", None), (2, 1, None, "x"), (2, 2, "assistant", "\U0001F600"),
            (3, 0, "user", "")]
    got = {r["conv_id"]: r for r in chat.formatted_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(t for role, t in own if role == "assistant")
        r = got[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))


def test_layouts_become_turns(spark):
    """The chat turns here are made up."""
    rows = [(1, '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": null}]}'),
            (2, '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}'),
            (3, '{"instruction": "add", "input": "1 2", "output": "3"}'), (4, '{"instruction": "add", "output": "3"}'),
            (5, '{"other": {"shape": 1}}'), (6, "no json"), (7, None), (8, '{"prompt": "p", "response": "r", "system": "s"}')]
    got = {}
    for r in chat.canonical_turns(spark.createDataFrame(rows, "k long, record string"), "record").orderBy("k", "position").collect():
        got.setdefault(r["k"], []).append((r["role"], r["text"]))
    assert got == {1: [("user", "hi"), ("assistant", "")], 2: [("user", "hi"), ("assistant", "yo")],
                   3: [("user", "add\n\n1 2"), ("assistant", "3")], 4: [("user", "add"), ("assistant", "3")],
                   5: [(None, None)], 6: [(None, None)], 7: [(None, None)],
                   8: [("system", "s"), ("user", "p"), ("assistant", "r")]}


