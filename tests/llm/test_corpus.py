"""Corpus operators on small made-up tables, against plain versions, round trips and held-out rows."""

import hashlib
import io
import os
import random
import re
import zipfile
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carecall.llm import (archives, chunks, components, decontamination, packing, reports, secret_scan, sharding, simhash,
                          sketch, surrogates, toxicity)

WORDS = "alder birch cedar dune ember fjord grove heath inlet juniper knoll lagoon meadow north orchard pine".split()


def sentence(seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(50)).translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(n))


def docs(spark, rows, extra=False):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    # Columns that operators might use for themselves.
    return df.selectExpr("*", "'x' score", "1L component_id", "2 place", "'y' digest") if extra else df


ODD = [(1, None), (2, ""), (None, "no id here"), (3, sentence(3)), (3, sentence(3)), (4, sentence(4, 30_000)), (5, " \n\t "),
       (6, "ends 𝒳 é퟿ 😀")]


@pytest.mark.parametrize("rows", [[], ODD])
def test_odd_tables(spark, rows):
    df, n = docs(spark, rows, extra=True), len(rows)
    assert simhash.near_duplicates(df, 4, 4).count() == n
    assert secret_scan.scan(df).count() == n
    assert sharding.write_shards(df, 1000).count() == n
    assert df.select(toxicity.toxicity(F.col("text"), toxicity.ToxicityModel())["score"].alias("s")).where("s < 0.01").count() == n
    assert df.select(surrogates.pseudonymized(F.col("text"), "k")["text"].alias("t")).where("t is null").count() == sum(
        t is None for _, t in rows)
    assert sketch.with_successor(df, lambda a, b: (len(a),), "n long").count() == n
    assert chunks.repeated_passages(df).count() == 0
    items = spark.createDataFrame([(9, sentence(3)), (8, None)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.contaminated(df, items).collect()} == ({3} if rows else set())
    packed = packing.pack(df, reports.tokenizer()).agg(F.count_distinct("doc_id"), F.min("doc_tokens")).first()
    assert tuple(packed) == ((6, 1) if rows else (0, None))


def test_toxicity_finds_the_passage_and_held_out_documents(spark):
    # Made-up insults stand for toxic words.
    r = random.Random(1)
    rows = []
    for i in range(900):
        text = sentence(i).split()
        for _ in range(3 * (i % 5 == 0)):
            text[r.randrange(60)] = r.choice(["blorgface", "snerkhead", "zumpwit"])
        rows.append((i, " ".join(text)))
    df = docs(spark, rows)
    labels = df.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(df.where("doc_id < 700"), labels.where("doc_id < 700"))
    found = df.where("doc_id >= 700").select("doc_id", "text", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    assert sum((r.t.score >= 0.7) == (r.doc_id % 5 == 0) for r in found) >= 0.98 * len(found)
    hit = max(found, key=lambda r: r.t.score)
    best = max(hit.t.passages, key=lambda p: p.score)
    assert re.search("blorgface|snerkhead|zumpwit", " ".join(hit.text.split()[best.first_word:best.last_word + 1]))


def test_later_toxic_passages_count_in_full():
    # Made-up insults stand for toxic words.
    scores = toxicity.WordScores({"blorgface$": 4.0, "snerkhead$": 3.0})
    text = " ".join(["blorgface snerkhead blorgface " + sentence(i) for i in range(3)])
    found = [score for _, _, score in toxicity.segments(text, scores)[1]]
    assert found == pytest.approx([8.0] * 3)


def test_archives_round_trip(spark, tmp_path):
    big, other = "<p>" + "é" * 90, "<b>" + "z" * 200
    rows = [(5, "u", big), (2, None, big), (7, "u v\r\n", big), (3, "w", "short"), (4, "w", "short"), (8, "x", None), (9, "y", other),
            (None, "z", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = archives.archive_pages(pages).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: r for r in got}
    for page, _, html in rows:
        raw = (html or "").encode()
        assert (by_id[page].payload_bytes, by_id[page].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
    assert {p: r.refers_to for p, r in by_id.items() if r.record_type == "revisit"} == {5: 2, 7: 2}
    assert by_id[2].payload.decode() == big and by_id[7].payload is None


def test_zip64_directory():
    """Members whose sizes and offsets stand in ZIP64 fields are found where they are."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        with z.open("a.warc", "w", force_zip64=True) as f:
            f.write(b"first")
        z.writestr("b.idx", b"second")
        z.writestr("c.txt", b"packed" * 50, zipfile.ZIP_DEFLATED)
    raw = out.getvalue()
    found = archives.central_directory(io.BytesIO(raw), len(raw))
    assert {n: raw[a:b] for n, (a, b) in found.items()} == {"a.warc": b"first", "b.idx": b"second"}


def test_simhash_index_matches_brute_force(spark):
    r = random.Random(2)
    prints = {r.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:120]:
        for _ in range(6):
            for bit in r.sample(range(64), r.randrange(1, 6)):
                p ^= 1 << bit
            prints.add(p)
    prints = np.array(sorted(prints), np.uint64)
    nodes = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "node long, print long")
    found = {x.node: x.component for x in components.connected_components(simhash.near_links(nodes, 4)).collect()}
    labels = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    for _ in range(len(prints)):
        new = np.array([labels[n].min() for n in near])
        if (new == labels).all():
            break
        labels = new
    assert [found.get(i, i) for i in range(len(prints))] == labels.tolist()


def test_batches_are_cut_between_groups_only():
    keys = np.sort(np.random.default_rng(3).integers(0, 40, 500))
    rows = pd.DataFrame({"k": keys, "j": keys // 7, "n": np.arange(500)})
    for size in (1, 7, 100, 1000):
        got = list(simhash.whole_groups((rows[i:i + size] for i in range(0, 500, size)), ["k", "j"]))
        assert pd.concat(got)["n"].tolist() == list(range(500)) and sum(g["k"].nunique() for g in got) == len(set(keys))
    assert not list(simhash.whole_groups(iter([rows[:0]]), ["k", "j"]))


@pytest.mark.parametrize("words", [0, 1, 40, 700, 9000])
def test_fingerprints_alone_tell_the_differing_paragraphs(words):
    for other in ["", "one", sentence(2, 5000), sentence(1, words // 2) + sentence(3, words // 2), "new start " + sentence(1, words)]:
        a, b = sentence(1, words), other
        old, new = sketch.paragraphs(a), sketch.paragraphs(b)
        prints = sketch.fingerprint(a), sketch.fingerprint(b)
        gone, added = sketch.difference(*map(sketch.Sketch.read, prints))
        assert (set(gone), set(added)) == (old - new, new - old)
        shared = 1 - len(old ^ new) / (len(old) + len(new)) if old or new else 1
        assert sketch.likeness(*prints) == sketch.likeness(*prints[::-1]) == pytest.approx(shared)


def test_successors_cross_range_borders(spark):
    rows = [(i * i, str(i)) for i in range(300)]
    got = {r.doc_id: r.b for r in sketch.with_successor(docs(spark, rows).repartition(7), lambda a, b: (b,), "b string").collect()}
    assert got == {i * i: str((i + 1) % 300) for i in range(300)}


def test_secret_spans(spark):
    # Made-up credentials.
    r = random.Random(5)
    key = "".join(r.choice(secret_scan.ENCODINGS[-1][1][:62]) for _ in range(44))
    texts = ['é😀 Token="token": abcdefghij PASSWORD = hunter2hunter2', "AKIA" + "Q7" * 8 + " " + "0a" * 20, f"see {key} there",
             "thisisalongordinarywordwithoutanysecretinit and abcdefghijklmnopqrstuvwxyz0123456789", "api-key: x api_key:'12345678'"]
    found = secret_scan.scan(docs(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        want = []
        for kind, pattern, group, least in [secret_scan.KINDS[0], ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]:
            want += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        assert [tuple(s) for s in row.base] == sorted(want)
    added = {text[s.start:s.end] for row, text in zip(found, texts) for s in row.spans if s.kind == "random"}
    assert added == {key}


def test_shards_fit_and_hold_the_documents(spark):
    rows = [(i if i % 3 else 0, "x" * (i % 90)) for i in range(3000)] + [(-1, "y" * 9000), (None, None)]
    df = docs(spark, rows).selectExpr("*", "'own' shard", "doc_id + 1 depth")
    got = sharding.write_shards(df, 4000).collect()
    sizes, ids, paths = Counter(), {}, {}
    for r in got:
        sizes[r.shard] += r.bytes
        ids.setdefault(r.path, []).append(r.doc_id)
        paths.setdefault(r.doc_id, set()).add(r.path)
    assert len(got) == len(rows) and all(sizes[r.shard] == r.shard_bytes for r in got)
    assert {r.doc_id for r in got if r.oversized} == {-1} and all(n <= 4000 or n == 9000 for n in sizes.values())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert all(len(p) == 1 for i, p in paths.items() if i) and len(paths[0]) > 1
    for path in list(ids)[:3]:
        held = spark.read.parquet(path)
        assert set(held.columns) == set(df.columns) and Counter(r.doc_id for r in held.collect()) == Counter(ids[path])


def test_shards_follow_from_ids_alone(spark):
    df = docs(spark, [(i, "x" * (i % 90)) for i in range(2000)])
    one, other = ({(r.doc_id, r.shard) for r in sharding.write_shards(d, 4000).collect()} for d in (df, df.repartition(5, "text")))
    assert one == other and len({s for _, s in one}) > 20


def test_surrogates():
    # Made-up personal data.
    text = "Mail anna.b@mail.example.com or +1 (555) 555-0199, card 4111 1111 1111 1111, host 10.2.3.4, since 2024-01-15. Mr. John Smith"
    new, counts = surrogates.replace_entities(text, b"k")
    assert counts == {"email": 1, "phone": 1, "card": 1, "ip": 1, "name": 1} and "2024-01-15" in new
    assert not any(x in new for x in ("anna.b", "555-0199", "4111 1111", "10.2.3.4", "John", "Smith"))
    assert surrogates.luhn_valid(re.search(r"card ([\d ]+\d)", new)[1]) and re.search(r"Mr\. [A-Z][a-z]{3,} [A-Z][a-z]{4}$", new)
    assert surrogates.replace_entities(text, b"k")[0] == new != surrogates.replace_entities(text, b"other")[0]
    mails = [f"u{i}@a.example" for i in range(1000)]
    assert len({surrogates.replace_entities(m, b"k")[0] for m in mails}) == 1000


def test_repeated_passage_survives_insertions(spark):
    shared = sentence(50, 70)
    rows = [(i, f"{sentence(100 + i, 40 + i)} {shared} {sentence(200 + i, 50)}") for i in range(4)] + [(9, sentence(9, 300))]
    found = chunks.repeated_passages(docs(spark, rows)).collect()
    assert {r.doc_id for r in found} == {0, 1, 2, 3} and all(r.first_doc_id == 0 for r in found)
    text = dict(rows)
    assert all(text[r.doc_id].encode()[r.first_byte:r.end_byte].decode() in shared for r in found)


def test_passages_just_long_enough_are_found_to_their_ends(spark):
    """Each of 150 passages of 51 words stands in two documents."""
    texts = [f"{sentence(1000 + i, 30)} to{i} {sentence(5000 + i // 2, 51)} from{i} {sentence(3000 + i, 45)}" for i in range(300)]
    texts += [f"{sentence(8000 + i, 30)} to{i} {sentence(9000, 49)} from{i} {sentence(8100 + i, 45)}" for i in range(2)]
    found = {r.doc_id: r for r in chunks.repeated_passages(docs(spark, list(enumerate(texts)))).collect()}
    assert sorted(found) == list(range(300))
    for i, r in found.items():
        assert texts[i].encode()[r.first_byte:r.end_byte].decode() == sentence(5000 + i // 2, 51)
        assert (r.words, r.first_doc_id) == (51, i - i % 2)


def test_every_passage_stands_in_full_in_another_document(spark):
    """Documents dealt from a few shared pieces, so that neighbouring pieces often come from different documents."""
    r = random.Random(11)
    pieces = [sentence(20_000 + i, r.choice([12, 30, 45, 60])) for i in range(60)]
    texts = [" ".join(r.choice(pieces) if r.random() < 0.4 else sentence(30_000 + 50 * i + k, 25) for k in range(8)) for i in range(120)]
    words = sentence(40_000, 70).split()  # the first document shares words 1 to 45 with one and 26 to 70 with another
    texts += [" ".join(words), " ".join(words[:45]) + " " + sentence(41_000), sentence(42_000) + " " + " ".join(words[25:])]
    found = chunks.repeated_passages(docs(spark, list(enumerate(texts)))).collect()
    for f in found:
        passage = texts[f.doc_id].encode()[f.first_byte:f.end_byte].decode()
        holders = [i for i, t in enumerate(texts) if f" {passage} " in f" {t} "]
        assert len(holders) > 1 and f.first_doc_id in holders and f.words == len(passage.split()) >= 50

    def runs(text, n=50):
        split = text.split()
        return {" ".join(split[i:i + n]) for i in range(len(split) - n + 1)}

    held = Counter(run for t in texts for run in runs(t))
    assert {f.doc_id for f in found} == {i for i, t in enumerate(texts) if any(held[run] > 1 for run in runs(t))}


def test_packing_is_exact(spark):
    rows = [(i, ("The CAT's “überraschung”, Ένας ΟΔΟΣ 12km!! " + sentence(i, 40 * i)) if i else None) for i in range(60)]
    tokenizer = packing.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    got = packing.pack(docs(spark, rows), reports.tokenizer()).collect()
    bins, pieces = {}, {}
    for r in got:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    for spans in [*bins.values(), *pieces.values()]:
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
    sizes = [sum(n for _, n in b) for b in bins.values()]
    assert max(sizes) <= 2048 and all(n & (n - 1) == 0 for n in sizes)


def test_changed_numbers_and_names_are_found_only_if_consistent(spark):
    ask = "a train leaves the old station with {0} people while {1} waits there for {0} minutes and then counts {2} more people outside"
    items = spark.createDataFrame([(1, ask.format(40, "Maria", 7))], "item_id long, text string")
    rows = [(1, "So " + ask.format(55, "Pedro", 8)), (2, ask.format(40, "Maria", 7).upper().lower()), (3, sentence(3)),
            (4, "a train leaves the old station with 1 people while Ann waits there for 2 minutes and then counts 3 more people outside")]
    assert {r.doc_id for r in decontamination.contaminated(docs(spark, rows), items, least_share=0.9).collect()} == {1}


def test_items_with_added_or_split_words_are_found(spark):
    words = sentence(70, 38).split()
    ask = f"{sentence(72, 13)} {{0}} {sentence(73, 13)} {{0}} {sentence(74, 13)}"  # a longer name takes six windows each time
    items = spark.createDataFrame([(1, " ".join(words)), (2, ask.format("Maria"))], "item_id long, text string")
    rows = [(1, " ".join([*words[:19], "really", *words[19:]])), (2, " ".join(words[:19])), (3, ask.format("Maria Lopez")), (4, sentence(71))]
    found = decontamination.contaminated(docs(spark, rows), items).collect()
    assert {(r.doc_id, r.item_id, r.windows) for r in found if r.doc_id != 3} == {(1, 1, 24)}
    assert {r.item_id for r in found if r.doc_id == 3} == {2}


def test_pipeline_keeps_one_copy_and_clean_documents(spark, data_dir):
    root = str(data_dir / "sf0.001")
    before = spark.read.parquet(f"{root}/documents.parquet").withColumn("extra", F.lit(1))
    after = corpus_pipeline.without_near_duplicates(spark, before, root)
    groups = reports.near_duplicate_groups(spark, root).select("component_id").distinct()
    assert after.columns == before.columns and after.count() == groups.count()
    assert corpus_pipeline.run(spark, root).count() > 0


def test_names_that_open_sentences_may_change(spark):
    question = "{0} buys some pens for the whole class today. {0} gives half of them away before lunch. How many pens are left for {0} then?"
    rows = [(1, "First read this. " + question.format("Pedro") + " " + sentence(1)), (2, question.format("Maria")),
            (3, question.replace("{0} gives", "Ann gives").format("Pedro") + " " + sentence(2)), (4, sentence(3))]
    items = spark.createDataFrame([(7, question.format("Maria"))], "item_id long, text string")
    found = {r.doc_id: r.share for r in decontamination.contaminated(docs(spark, rows), items, least_share=0.9).collect()}
    assert found == {1: 1.0, 2: 1.0}


def test_short_items_match_word_by_word(spark):
    items = [(1, "Name the capital of Peru."), (2, "12 34 56 78 90 11 22 33 44 55"), (3, "fjord"), (4, "?!")]
    rows = [(1, sentence(1) + " name the capital of peru " + sentence(2)), (2, "name the capital of Chile"),
            (3, "then 12 34 56 78 90 11 22 33 44 55 end"), (4, "12 34 56 78 99 11 22 33 44 55"), (5, "a fjord, too"), (6, "?!")]
    found = decontamination.contaminated(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2), (5, 3)}


def best_segments(values):
    """The contiguous part with the largest sum, then those left and right of it in the same way."""
    sums = {(a, b): sum(values[a:b]) for a in range(len(values)) for b in range(a + 1, len(values) + 1)}
    if not sums or max(sums.values()) <= 1e-9:
        return []
    a, b = max(sums, key=sums.get)
    return [*best_segments(values[:a]), (a, b - 1, sums[a, b]), *((a2 + b, b2 + b, s) for a2, b2, s in best_segments(values[b:]))]


def test_segments_are_the_maximal_ones():
    r = random.Random(8)
    for _ in range(200):
        # Made-up words stand for toxic ones; each occurs once, so that none counts less for being repeated.
        toxic = {f"snerk{chr(97 + i)}": r.uniform(0.1, 2.5) for i in range(12)}
        words = r.sample([*toxic, *["alder"] * r.choice([5, 20, 60])], k=12 + 5)
        values = [toxic.get(w, -toxicity.GAP_COST) for w in words]
        found = toxicity.segments(" ".join(words), toxicity.WordScores({f"{w}$": v for w, v in toxic.items()}))[1]
        assert [f[:2] for f in found] == [b[:2] for b in best_segments(values)]
        assert [f[2] for f in found] == pytest.approx([b[2] for b in best_segments(values)])


def test_scan_time_grows_in_line_with_the_text():
    toxic = toxicity.WordScores({"snerkhead$": 1.0})
    text = ("snerkhead " + "alder " * 9) * 40_000  # a quadratic scan would take minutes
    assert len(toxicity.segments(text, toxic)[1]) == 40_000


def test_archive_member_without_an_index(spark, tmp_path):
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Target-URI: u\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n")
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n"
    with zipfile.ZipFile(tmp_path / "other.wacz", "w", zipfile.ZIP_STORED) as z:
        z.writestr("archive/data.warc", b"".join(record % (i, len(block) + 9, block + b"page %04d" % i) for i in range(600)))
    found = archives.read_archives(spark.createDataFrame([(str(tmp_path / "other.wacz"),)], "path string")).collect()
    assert sorted(r.payload for r in found) == [b"page %04d" % i for i in range(600)]


def test_every_mention_of_a_name_gets_the_same_surrogate():
    # Made-up people.
    text = "Mr. John Smith met Ann. John Smith said so, and Smith left. Maria Lopez stayed; Smithson and the smith did not."
    new, counts = surrogates.replace_entities(text, b"k")
    given, family = re.match(r"Mr\. (\w+) (\w+) met Ann\.", new).groups()
    assert {given, family}.isdisjoint({"John", "Smith"}) and new.count(family) == 3 and f". {given} {family} said so" in new
    assert "Lopez" not in new and new.endswith("Smithson and the smith did not.") and counts["name"] >= 4
    for name in ("王伟明", "محمد", "김민수"):
        found, _ = surrogates.replace_entities(f"Dr. {name} came", b"k")
        assert re.fullmatch(r"Dr\. \w+ came", found) and name not in found and len(found) == len(f"Dr. {name} came")
