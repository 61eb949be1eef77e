"""Every corpus operator against a plain reading of the same rules, on small rows with odd cases."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from conftest import tables_dir
from invented_corpus import corpus, no_documents, texts

from airspace.llm import byte_bpe, exact_dedup, language_id, license_scan, mixing, near_dedup, quality, queries
from airspace.llm.license_texts import SENTENCES

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def words_of(text, lower=False):
    raw = (text or "").encode()
    return WORD.findall(raw.translate(LOWER) if lower else raw)


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query",
    ["byte_bpe_round_trip", "exact_duplicates", "license_statements", "near_duplicates", "repeated_passages", "source_mix", "token_file_index", "document_languages"],
)
def test_an_empty_table_gives_no_rows(spark, no_documents, query):
    assert getattr(queries, query)(spark, no_documents).count() == 0


def test_texts_are_encoded_once(spark, corpus):
    plan = queries.byte_bpe_round_trip(spark, corpus)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("encode(text") == 1


def test_token_ids_are_those_of_the_usual_encoder(spark, corpus, texts):
    import tiktoken

    lines = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    usual = tiktoken.Encoding("usual", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(queries.byte_bpe_round_trip(spark, corpus))
    for doc_id, text in texts.items():
        ids = usual.encode_ordinary(text or "")
        row = found[doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(" ".join(map(str, ids)).encode()))
        assert row.decoded_sha256 == sha((text or "").encode())


def test_large_batches_are_encoded_and_decoded_in_parts():
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    codec = byte_bpe.ByteBpe(vocabulary)
    texts = ["", None, *(f"{k} Straße, né 東京 " * 9000 for k in range(30)), None, "end"]
    ids = list(byte_bpe._encoded([pa.array(texts)], codec))
    assert len(ids) > 3 and not codec._known
    lists = pa.array([None, [None], *(x for part in ids for x in part.to_pylist())], pa.list_(pa.int32()))
    parts = list(byte_bpe._decoded([lists[:0], lists[:1], lists[1:]], byte_bpe._tokens(vocabulary)))
    assert len(parts) > 4
    assert [x for part in parts for x in part.to_pylist()] == [b"", b"", *((x or "").encode() for x in texts)]


def test_exact_duplicates_keep_the_largest_identifier(spark, corpus, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)
    for doc_id, row in by_id(queries.exact_duplicates(spark, corpus)).items():
        own = groups[texts[doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), doc_id == max(own))
        assert row.text_sha256 == sha((texts[doc_id] or "").encode())


def test_repeated_passages_leave_later_documents(spark, corpus, texts):
    first = {}
    for doc_id, text in texts.items():
        own = words_of(text)
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), doc_id)
    removed = 0
    for doc_id, row in by_id(queries.repeated_passages(spark, corpus)).items():
        own = words_of(texts[doc_id])
        gone = set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < doc_id:
                gone.update(range(k, k + 13))
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(own), len(gone), sha(kept))
        removed += len(gone)
    assert removed


def test_near_duplicates_are_the_components_of_all_similar_pairs(spark, corpus, texts):
    sets = {}
    for doc_id, text in texts.items():
        own = words_of(text, lower=True)
        sets[doc_id] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    component = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and component[a] < component[b]:
                    component[b], changed = component[a], True
    found = by_id(queries.near_duplicates(spark, corpus))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }


def test_links_between_texts_of_one_large_template_are_all_found(spark):
    """Two texts of a pair are 0.766 alike, texts of different pairs 0.733 at most."""
    draw = np.random.default_rng(3)
    invent = lambda count: " ".join(f"{x:x}" for x in draw.integers(0, 2**40, count))
    template, texts = invent(400), []
    for _ in range(60):
        both = invent(14)
        texts += [f"{template} {both} {invent(62)}" for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.label_near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(120)}


def test_rare_shingles_bring_few_pairs_together(spark):
    """Half of each text is a shared template: only the similar pair meets, however many texts there are."""
    draw = np.random.default_rng(4)
    invent = lambda count: " ".join(f"{x:x}" for x in draw.integers(0, 2**40, count))
    template = invent(100)
    texts = [f"{template} {invent(100)}" for _ in range(50)]
    texts.append(texts[-1] + " end")
    sets = [(i, 196 + i // 50, text) for i, text in enumerate(texts)]
    early = near_dedup.early_shingles(spark.createDataFrame(sets, "set_id long, n_shingles long, text string"))
    pairs = near_dedup.pairs_by_rare_shingles(early.withColumn("component", F.col("set_id")))
    assert [tuple(r) for r in pairs.collect()] == [(49, 50)]


def test_a_repeated_identifier_does_not_take_other_texts_along(spark):
    copied, other = (" ".join(f"{word}{i}" for i in range(60)) for word in ("copied", "other"))
    docs = spark.createDataFrame([(3, copied), (7, copied + " end"), (7, other), (8, None)], "doc_id long, text string")
    assert {tuple(r) for r in near_dedup.drop_near_duplicates(docs).collect()} == {(3, copied), (7, other), (8, None)}


def test_sketches_estimate_similarity_whatever_the_sets_size():
    draw = np.random.default_rng(1)
    for size in (4, 40, 4000):
        agree = []
        for _ in range(40):
            items = draw.integers(0, 2**63, size + size // 4, dtype=np.uint64)
            rows = np.repeat([0, 1], size)
            sketch = near_dedup.similarity_sketches(rows, np.concatenate([items[:size], items[-size:]]), 2)
            agree.append((sketch[0] == sketch[1]).mean())
        assert abs(np.mean(agree) - 0.6) < 0.06


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 101), (102, 101), (7, 7)]
    found = near_dedup.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.member: r.component for r in found} == {**{k: 1 for k in range(2, 41)}, 101: 100, 102: 100}


def test_license_phrases_are_found_at_every_place(spark, corpus, texts):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for doc_id, row in by_id(queries.license_statements(spark, corpus)).items():
        own = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[doc_id] or "").encode().translate(LOWER))
        places = [
            (k, label) for phrase, label in phrases.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.encode().split()
        ]
        starts = [k for k, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def labels_of(spark, statements):
    """Labels found in each text, which stands among words that say nothing of licences."""
    docs = spark.createDataFrame([(i, f"Some words before. {s}. Some after.") for i, s in enumerate(statements)], "doc_id long, text string")
    return [r.labels for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]


def test_every_license_name_is_found_by_itself(spark):
    statements = {
        "Distributed under the GNU Affero General Public License": "agpl", "See the GNU Lesser General Public Licence": "lgpl",
        "See the GNU General Public Licence": "gpl", "Distributed under the AGPL v3": "agpl-3", "Distributed under the LGPL 2.1": "lgpl-2.1",
        "Distributed under the GPL v3": "gpl-3", "Under the terms of Apache 2.0": "apache-2.0", "Released under the MIT": "mit",
        "Provided under BSD 3-clause": "bsd", "Mozilla Public License 2.0": "mpl-2.0", "Eclipse Public License": "epl",
        "European Union Public Licence 1.2": "eupl-1.2", "ISC License": "isc", "zlib/libpng licence": "zlib", "Artistic License 2.0": "artistic-2.0",
        "Boost Software License 1.0": "boost-1.0", "SIL Open Font License": "ofl", "Open Database License": "odbl", "CC0 1.0": "cc0-1.0",
        "Creative Commons Attribution 4.0": "cc-by-4.0", "Placed in the public domain": "public-domain", "Unlicense": "unlicense",
    }
    found = zip(statements.items(), labels_of(spark, statements))
    assert [(text, labels) for (text, label), labels in found if label not in labels] == []


def test_licenses_are_told_by_their_sentences(spark):
    expected = [(label, sentence) for label, sentences in SENTENCES.items() for sentence in sentences]
    found = labels_of(spark, [sentence.capitalize() for _, sentence in expected])
    assert [(label, sentence, labels) for (label, sentence), labels in zip(expected, found) if label not in labels] == []


def test_glued_versions_and_written_out_restrictions(spark):
    statements = {
        "GPLv3": "gpl-3", "Licensed under GPLv2+": "gpl-2", "LGPLv2.1": "lgpl-2.1", "under the AGPLv3": "agpl-3", "MPLv2": "mpl-2", "EUPLv1.2": "eupl-1.2",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd", "Creative Commons Attribution-NoDerivs-NonCommercial 1.0": "cc-by-nc-nd-1.0",
        "Creative Commons Attribution Non-Commercial No Derivative Works": "cc-by-nc-nd", "Creative Commons Attribution-NonCommercial": "cc-by-nc",
        "Creative Commons Attribution-NoDerivatives 4.0": "cc-by-nd-4.0", "Creative Commons Attribution\u2013Share-Alike License 3.0": "cc-by-sa-3.0",
        "Creative Commons BY-NC": "cc-by-nc", "Creative Commons ShareAlike 1.0": "cc-sa-1.0", "Creative Commons Zero": "cc0",
        "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd-4.0",
    }
    assert labels_of(spark, statements) == [[label] for label in statements.values()]


def test_the_mix_meets_the_targets(spark, corpus, texts):
    found = by_id(queries.source_mix(spark, corpus))
    sources = defaultdict(list)
    for k, doc_id in enumerate(texts):
        assert found[doc_id].size == len(words_of(texts[doc_id]))
        assert found[doc_id].taken <= 2 * found[doc_id].size
        sources[k % 4].append(found[doc_id])
    total = sum(r.size for r in found.values())
    assert sum(rows[0].target for rows in sources.values()) == pytest.approx(1.5 * total)
    for rows in sources.values():
        assert rows[0].source_size == sum(r.size for r in rows)
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 2 * max(r.size for r in found.values())
    assert found == by_id(queries.source_mix(spark, corpus))


@pytest.mark.parametrize(
    "sizes, targets",
    [([300, 100], [450, 150]), ([600] * 6, [1200, 500, 1000, 1200, 500, 1000]), ([300, 100, 200], [450, 150, 300])],
)
def test_sources_with_equal_room_share_the_whole_budget(spark, sizes, targets):
    rows = spark.createDataFrame([(f"source {i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    found = mixing.source_targets(rows, (3, 1, 2), share=1.5, most_repeats=2).orderBy("source").collect()
    assert [r.target for r in found] == pytest.approx(targets)


def test_the_mix_has_a_result_for_every_row(spark, tmp_path):
    rows = [(None, "one two", "a"), (None, "one two three", "a"), (7, "one", "a"), (7, "one two three four", "b"), (7, "one", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.source_mix(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.size) for r in found) == [(0, 2), (0, 3), (7, 1), (7, 1), (7, 4)]
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)


def test_token_files_hold_every_document_in_order(spark, corpus, texts):
    from tokenizers import Tokenizer

    usual = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = by_id(queries.token_file_index(spark, corpus)), 0
    for doc_id, text in texts.items():
        ids = usual.encode(text or "", add_special_tokens=False).ids + [1]
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_top_k_is_that_of_all_products(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = {i: draw.normal(size=16).round(2).tolist() for i in range(150)}
    vectors |= {150: vectors[3], 151: vectors[3]}
    bad = [(200, None), (220, [float("nan")] * 16), (221, [None] + [0.5] * 15), (222, [float("inf")] * 16)]
    rows = [*vectors.items(), *bad]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in range(0, 152, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = queries.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_exact_copies_of_common_and_rare_texts(spark):
    """A third of 3,000 rows share one text; the others come in pairs or alone."""
    docs = spark.range(3000).selectExpr("id doc_id", "case when id % 3 = 0 then 'common' when id < 1500 then string(id div 3) else string(id) end text")
    members = defaultdict(list)
    for r in docs.collect():
        members[r.text].append(r.doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids)) for ids in members.values() for i in ids}
    found = exact_dedup.label_exact_duplicates(docs).drop("text_digest").collect()
    assert len(found) == 3000 and {tuple(r) for r in found} == expected


def test_every_labelled_language_is_learned(spark):
    docs = spark.range(520).selectExpr("id doc_id", "concat('l', id) lang", "translate(concat('word', id), '0123456789', 'abcdefghij') text")
    counts = language_id.learn_languages(docs)
    assert len(set(counts["lang"].to_pylist())) == 520
    found = docs.where("doc_id % 100 = 19").select("lang", language_id.identify_language("text", counts)["lang"].alias("found"))
    assert all(r.lang == r.found for r in found.collect())


def test_held_out_quality_and_language(spark):
    folder = tables_dir("sf0.01")
    truth = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = queries.quality_scores(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = queries.document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.95


def test_quality_from_good_labels_alone(spark):
    """Bad texts are told apart though no label names one."""
    folder = tables_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("good"))
    taught = F.col("doc_id") % 3 != 0
    rows = docs.join(labels.where("quality is not null"), "doc_id").where(~taught)
    scored = rows.select("quality", quality.quality_score("text", quality.learn_quality(docs.where(taught), good.where(taught))).alias("score"))
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored.collect()]) >= 0.95


@pytest.mark.parametrize("share", [0.2, 0.5, 0.85])
def test_share_of_good_texts_is_estimated(share):
    draw = np.random.default_rng(3)
    rows = lambda count, centre: draw.normal(centre, 0.3, (count, quality.N_FEATURES)).astype(np.float32)
    goods = int(4000 * share)
    unlabelled = draw.permutation(np.concatenate([rows(goods, 0.1), rows(4000 - goods, -0.1)]))
    assert abs(quality.estimate_prior(rows(3000, 0.1), unlabelled) - share) < 0.06


def test_quality_without_texts_or_labels(spark, no_documents):
    docs = spark.read.parquet(f"{no_documents}/documents.parquet")
    model = quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, good boolean"))
    assert docs.select(quality.quality_score("text", model)).collect() == []
    assert 0 <= spark.range(1).select(quality.quality_score(F.lit(None).cast("string"), model)).first()[0] <= 1
