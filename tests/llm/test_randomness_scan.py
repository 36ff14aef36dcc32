"""Secret scans against regular expressions. All keys and passwords here are made up for the test."""

import re
from hashlib import sha256
from threading import Timer

import numpy as np
from pyspark.sql import functions as F

from orewatch.llm.randomness_scan import KINDS, document_secrets, find_secrets, mask_secrets

ASSIGN = r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"


def known_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[1]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans)


ODD = [None, "", "password=short", "PASSWORD = \"longenough\" é🙂 token:abcdefgh", "AKIAABCDEFGH1234 AKIA AKIA12", "f" * 32 + "g" + "0" * 31,
       "password=token= abcdefghijkl", "secret=secret=secret=x api_key: 'aaaaaaaaaaaa' apikey=bbbbbbbbb", "token=12345678 " * 3000]


def test_known_shapes_match_regular_expressions(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, secrets string").drop("secrets")
    for row in find_secrets(docs).collect():
        assert [tuple(s) for s in row.secrets if s.kind < 3] == known_spans(ODD[row.doc_id]), ODD[row.doc_id]
    assert find_secrets(docs.limit(0)).count() == 0


def test_random_strings_are_found_and_ordinary_ones_left(spark):
    draw = np.random.default_rng(5)
    signs = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    random = ["".join(draw.choice(signs, 40)) for _ in range(200)]
    ordinary = ["internationalizations", "src/main/java/org/example/Application", "z" * 40, "customer_account_number_2024",
                "Donaudampfschifffahrtsgesellschaft", "abcdefghijklmnopqrstuvwxyz0123456789", "12345678901234567890", "-" * 60,
                "GetCustomerAccountByIdentifier", "2026-05-01_2026-05-31_report_final"]
    rows = [(i, f"see {s} there") for i, s in enumerate(random + ordinary)]
    found = {r.doc_id: r.secrets for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum([tuple(s) for s in found[i]] == [(4, 3, 44)] for i in range(200)) >= 190
    assert [ordinary[i - 200] for i in found if i >= 200 and found[i]] == []


def test_share_of_random_keys_found_by_encoding_and_length(spark):
    draw, lower, upper, digits = np.random.default_rng(1), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    # Per encoding, the least share found among keys of 20, 32 and 40 characters.
    expected = {digits + lower[:6]: (0.85, 0.97, 0.97), lower: (0.7, 0.88, 0.94), upper + digits[2:8]: (0.75, 0.9, 0.94),
                lower + digits: (0.75, 0.93, 0.95), lower + upper: (0.88, 0.95, 0.95), lower + upper + digits + "+/": (0.93, 0.95, 0.97)}
    rows = [(signs, size, f"see {''.join(draw.choice(list(signs), size))} there") for signs in expected for size in (20, 32, 40) for _ in range(200)]
    docs = spark.createDataFrame(rows, "signs string, size int, text string")
    found = find_secrets(docs).groupBy("signs", "size").agg(F.avg((F.size("secrets") > 0).cast("int")).alias("share"))
    shares = {(r.signs, r["size"]): r.share for r in found.collect()}
    for signs, least in expected.items():
        for size, share in zip((20, 32, 40), least):
            assert shares[signs, size] >= share, (signs, size, shares[signs, size])


def test_ordinary_long_names_are_left(spark):
    names = ["donaudampfschifffahrtskapitaen", "anticonstitutionnellement", "electroencefalografistas", "configuration_manager_factory",
             "AbstractSingletonProxyFactoryBean", "MAXIMUM_CONNECTION_TIMEOUT_SECONDS", "usr/share/doc/packages/readme", "2027-01-10T21-47-00_backup_03",
             "550e8400-e29b-41d4-a716-446655440000", "order-number-20270110-000123", "12345678901234567890123", "xxxxxxxxxxxxxxxxxxxxxxxxx"]
    docs = spark.createDataFrame([(" ".join(names),), *[(f"see {n} there",) for n in names]], "text string")
    assert [r.text for r in find_secrets(docs).where(F.size("secrets") > 0).collect()] == []


def test_masking(spark):
    text = "é password=" + "0a" * 20 + " end token: abcdefgh"
    docs = find_secrets(spark.createDataFrame([(text,), ("clean",), (None,)], "text string"))
    got = [r[0] for r in docs.select(mask_secrets(F.col("text"), F.col("secrets"))).collect()]
    assert got == ["é [SECRET] end [SECRET]", "clean", None]


def test_stored_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in document_secrets(spark, sf001).collect():
        spans = known_spans(texts[row.doc_id])
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == kind for _, k, _ in spans) for kind in range(3))
        assert row.base_sha256 == sha256(listed.encode()).hexdigest()


def test_text_of_many_keys_is_scanned_in_little_time(spark):
    draw, signs = np.random.default_rng(7), list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    keys = ["".join(draw.choice(signs, 32)) for _ in range(1500)]
    text = " ".join(("token=" if i % 2 else "see ") + key for i, key in enumerate(keys))
    late = Timer(60, spark.sparkContext.cancelAllJobs)
    late.start()
    try:
        found = find_secrets(spark.createDataFrame([(text,)], "text string")).first().secrets
    finally:
        late.cancel()
    assert [tuple(s) for s in found if s.kind < 3] == known_spans(text)
    assert sum(s.kind == 3 for s in found) > 700


def test_many_keys_are_masked_in_little_time(spark):
    # Made-up keys.
    draw, signs = np.random.default_rng(8), list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    keys = ["".join(row) for row in draw.choice(signs, (16_000, 32))]
    docs = spark.createDataFrame([(" é ".join("token=" + key for key in keys),)], "text string")
    late = Timer(30, spark.sparkContext.cancelAllJobs)
    late.start()
    try:
        masked = find_secrets(docs).select(mask_secrets(F.col("text"), F.col("secrets"))).first()[0]
    finally:
        late.cancel()
    assert masked == " é ".join(["[SECRET]"] * len(keys))
