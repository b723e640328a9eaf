"""Finding spans, toxicity, language-model scores and neighbours on small made-up rows."""

import base64
import json
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from dialtone.llm import ann, ngram_lm, pii, secrets, toxicity


def test_personal_data_by_form(spark):
    # Numbers and addresses are made up.
    texts = [
        "a@b.c_d@e.f x@y.zz", "é a.b@c-d.e.f. 1.2.3.4.5.6.7.8 999.1.1.1 0255.1.1.01", "4111 1111 1111 1111, 4111-1111-1111-1112",
        "+1 (555) 123-4567. +12", "𝒳𝒳 a@b.co 😀 +49 30 1234567 ", "@@@ a@.b a@b..c", "Please call Mr. John Smith",
    ]
    found = pii.personal_data_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    base = {r.doc_id: [x for x in r.spans.split(",") if x.split(":")[0] in pii.BASE] for r in found}
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for i, text in enumerate(texts):
        for kind, pattern in plain.items():
            spans = [m for m in re.finditer(pattern, text) if kind == "email" or len(re.sub("[^0-9]", "", m[0])) >= 8]
            assert [x for x in base[i] if x.startswith(kind)] == [f"{kind}:{m.start()}:{m.end()}" for m in spans]
    assert [x for x in base[1] if x.startswith("ip")] == ["ip:15:22", "ip:23:30", "ip:41:52"]
    assert base[2] == ["card:0:19"]
    assert [r.spans for r in found if r.doc_id == 6] == ["person:12:26"]


def test_masking(spark):
    docs = spark.createDataFrame([(1, "write a@b.co or +49 30 1234567!", 31)], "doc_id long, text string, n_chars int")
    assert pii.mask_personal_data(docs).collect()[0][1:] == ("write [EMAIL] or [PHONE]!", 25)


def test_secrets_need_structure():
    encode = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    # All of these credentials are made up for the test.
    token = f"{encode({'alg': 'HS256', 'typ': 'JWT'})}.{encode({'sub': 'x'})}.c2lnbmF0dXJl"
    key = bytes([0x30, 0x0B, 0x02, 0x01, 0x00, 0x04, 0x06]) + b"abcdef"
    for data, good in ((key, True), (key[:-1], False), (key + b"x", False)):
        assert secrets.is_private_key(data) is good
    assert [x[0] for x in secrets.confirmed_secrets(f"x {token} y")] == ["signed_token"]
    assert secrets.confirmed_secrets(token.replace("eyJ", "eyK")) == []
    text = "Password = 'hunter22' token:short AKIAABCDEFGHIJKL " + "0f" * 16
    assert secrets.base_secrets(text) == [("assign", 0, 20), ("access", 34, 50), ("hex", 51, 83)]


def der(tag, *parts):
    content = b"".join(parts)
    size = bytes([len(content)]) if len(content) < 128 else b"\x82" + len(content).to_bytes(2, "big")
    return bytes([tag]) + size + content


def test_only_private_keys_are_secret():
    # The structures of key files around filler bytes, made up for the test.
    number, algorithm = der(2, b"\x5a" * 64), der(0x30, der(6, b"\x2a\x86\x48"), b"\x05\x00")
    zero, one = der(2, b"\0"), der(2, b"\1")
    fields = lambda *xs: b"".join(len(x).to_bytes(4, "big") + x for x in xs)
    shell = b"openssh-key-v1\0" + fields(b"none", b"none", b"") + b"\0\0\0\1" + fields(b"\x5a" * 40, b"\x5a" * 90)
    secret = {
        "rsa": der(0x30, zero, *[number] * 8),
        "with algorithm": der(0x30, zero, algorithm, der(4, der(0x30, zero, *[number] * 8))),
        "curve": der(0x30, one, der(4, b"\x5a" * 32), der(0xA0, der(6, b"\x2a"))),
        "encrypted": der(0x30, der(0x30, der(6, b"\x2a\x86"), der(0x30, number)), der(4, b"\x5a" * 99)),
        "shell": shell,
    }
    public = {
        "rsa public": der(0x30, number, der(2, b"\1\0\1")),
        "public with algorithm": der(0x30, algorithm, der(3, b"\0" + number)),
        "certificate": der(0x30, der(0x30, one, algorithm, number), algorithm, der(3, b"\0" + number)),
        "signature": der(0x30, number, number),
        "shell public": fields(b"ssh-ed25519", b"\x5a" * 32),
        "bad inner length": der(0x30, zero, bytes([0x30, 9]) + algorithm[2:], der(4, b"\x5a" * 32)),
    }
    for name, data in (secret | public).items():
        encoded = base64.b64encode(data).decode()
        found = [x[0] for x in secrets.confirmed_secrets(f"key {encoded} end")]
        assert found == (["encoded_key"] if name in secret else []), name
        armoured = f"-----BEGIN PRIVATE KEY-----\n{encoded}\n-----END PRIVATE KEY-----"
        assert ("private_key" in [x[0] for x in secrets.confirmed_secrets(armoured)]) == (name in secret), name
    hidden = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n" + base64.b64encode(b"\x5a" * 64).decode()
    text = f"-----BEGIN RSA PRIVATE KEY-----\n{hidden}\n-----END RSA PRIVATE KEY-----"
    assert secrets.confirmed_secrets(text) == [("private_key", 0, len(text))]


def test_base_secrets_equal_a_plain_search():
    rng = random.Random(8)
    parts = ["password", "Token", "api_key", "apikey", "SECRET", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGH", "12345678", "abcdef01" * 4, "hunter2", "é", "\n", ""]
    plain = {
        "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+",
        "hex": "[0-9a-f]+",
    }
    least = {"assign": (1, 8), "access": (0, 16), "hex": (0, 32)}
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        found = [
            (kind, *m.span())
            for kind, pattern in plain.items()
            for m in re.finditer(pattern, text)
            if len(m[least[kind][0]]) >= least[kind][1]
        ]
        assert secrets.base_secrets(text) == found


def test_short_keys_are_found_in_base64_and_hex_of_either_case():
    # Structures of private keys around filler bytes, made up for the test.
    curve = "06082a8648ce3d030107"
    keys = {
        "MEECAQAw": "3041020100301306072a8648ce3d0201" + curve + "042730250201010420" + "5a" * 32,
        "MDECAQEE": "30310201010420" + "5a" * 32 + "a00a" + curve,
        "MEcCAQAw": "3047020100300506032b6571043b0439" + "5a" * 57,
    }
    for start, key in keys.items():
        encoded = base64.b64encode(bytes.fromhex(key)).decode()
        assert encoded.startswith(start)
        for text in (encoded, key, key.upper()):
            assert secrets.confirmed_secrets(f"x {text} y") == [("encoded_key", 2, 2 + len(text))]
    assert secrets.base_secrets(keys["MDECAQEE"].upper()) == []
    # A made-up signature has the same outer form.
    signature = bytes.fromhex("3044" + ("0220" + "5a" * 32) * 2)
    assert secrets.confirmed_secrets(f"{base64.b64encode(signature).decode()} {signature.hex()}") == []


def test_toxic_sentences_are_learned_from_documents():
    rng = random.Random(1)
    plain = [f"word{i}" for i in range(200)]

    def text(toxic):
        sentences = [" ".join(rng.choices(plain, k=8)) for _ in range(rng.randrange(1, 12))]
        if toxic:
            sentences[rng.randrange(len(sentences))] += f" vile{rng.randrange(9)}"
        return ". ".join(sentences)

    labels = np.array([int(rng.random() < 0.2) for _ in range(1500)])
    texts = [text(x) for x in labels]
    learned = toxicity.train(texts[:1000], labels[:1000])
    sentences = [[] for _ in texts[1000:]]
    scores = toxicity.document_scores(learned, texts[1000:], sentences)
    assert ((scores >= toxicity.THRESHOLD) == labels[1000:]).mean() > 0.98
    assert all("vile" in x["text"] for own, label in zip(sentences, labels[1000:]) if label for x in own[:1])


def test_scores_equal_plain_counts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("the cat sat on a mat And".split(), k=rng.randrange(0, 30))) for _ in range(60)]
    found = {r.doc_id: r for r in ngram_lm.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    tokens = [[*x.lower().split(), None] for x in texts]
    learned = [t for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = Counter(x for t in learned for x in t)
    n = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[x] + 1) / (n + len(counts) + 1)) for x in own)
        assert math.isclose(found[i].base_score, base) and found[i].n_tokens == len(own) and found[i].train_tokens == n
        assert found[i].score < 0


def test_scores_equal_a_plain_mixture(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("the cat sat on a mat and ran".split(), k=rng.randrange(0, 40))) for _ in range(90)]
    found = {r.doc_id: r for r in ngram_lm.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    part = [zlib.crc32(str(i).encode()) % 7 for i in range(len(texts))]
    tokens = [[*x.split(), None] for x in texts]

    def model(parts):
        """For a document's tokens, the bucket of the word before and the three estimates."""
        learned = [t for t, p in zip(tokens, part) if p in parts]
        words, pairs = (Counter(x for t in learned for x in y(t)) for y in (list, lambda t: zip([None, *t], t)))
        n = sum(words.values())

        def estimates(own):
            for before, word in zip([None, *own], own):
                after = pairs[before, word] / max(words[before], 1)
                yield int(math.log2(words[before] + 1)), (after, words[word] / n, 1 / (len(words) + 1))

        return estimates

    # Weights are fitted on documents that the counts leave out.
    fitting, steps = model({0, 1, 4, 5, 6}), Counter()
    for own, p in zip(tokens, part):
        for bucket, (*some, even) in fitting(own) if p == 3 else ():
            steps[bucket, *(round(math.log2(x / even) * 8) if x else -(10**6) for x in some)] += 1
    rows = [(*key, n) for key, n in steps.items()]
    weights = ngram_lm.mixture_weights(ngram_lm.pd.DataFrame(rows, columns=["bucket", "after", "alone", "tokens"]))
    scoring = model({0, 1, 3, 4, 5, 6})
    for i, own in enumerate(tokens):
        expected = sum(math.log10(np.dot(weights[bucket], some)) for bucket, some in scoring(own))
        assert math.isclose(found[i].score, expected, rel_tol=1e-9)


def test_counts_beyond_32_bits():
    keys = np.array([5, 1 << 40, (1 << 64) - 1], dtype=np.uint64)
    assert ngram_lm._read_keys(ngram_lm._write_keys(keys)).tolist() == keys.tolist()
    row = {"task": 0, "pairs": True, "keys": ngram_lm._write_keys(keys)}
    rows = [row | {"pack": i, "left_out": i == 1, "counts": ngram_lm._write_counts(np.array([3_000_000_000, i, 0]))} for i in (0, 1)]
    answers = ngram_lm._answer(ngram_lm.pd.DataFrame(rows))
    assert ngram_lm._counts_of(answers[:1], True, fitting=False).tolist() == [6_000_000_000, 1, 0]
    assert ngram_lm._counts_of(answers[:1], True, fitting=True).tolist() == [3_000_000_000, 0, 0]


def test_neighbours_are_mostly_the_nearest(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[200:500] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # No part in the search: null, zero, not finite, a null component.
    rows += [(2000, None), (2001, [0.0] * 12), (2002, [math.nan] * 12), (2003, [None] * 12), (2004, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = ann.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10, shard_rows=500).collect()
    hits = 0
    for query in range(0, 1500, 50):
        scores = vectors @ vectors[query]
        order = sorted((i for i in range(1500) if i != query), key=lambda i: (-scores[i], i))[:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(math.isclose(r.score, scores[r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(order))
    assert hits >= 0.95 * 300 and len(found) == 300
    assert ann.nearest_neighbours(table.limit(0), table).collect() == []


def test_neighbours_of_vectors_of_very_different_length(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16))
    vectors[7] *= 10_000
    vectors[8] /= 10_000
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [rows[5], (None, [1.0] * 16, "x", 1), (9000, [1.0] * 3, "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, band string, shard int")
    found = ann.nearest_neighbours(table, table.where("vec_id % 60 = 0"), shard_rows=2000, block_rows=20).collect()
    hits = 0
    for query in range(0, 3000, 60):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * 50
    # The one vector of another size has nothing to be compared with.
    assert {r.query_id for r in found} == set(range(0, 3000, 60))


def test_bands_follow_the_length_of_vectors(spark):
    rows = [([3.0, -4.0],), ([0.0, 1e-200],), ([1e200, 1e200],), ([-8.0],)]
    banded = ann.with_band(spark.createDataFrame(rows, "embedding array<double>"))
    assert [r.band for r in banded.collect()] == [2, -664, 665, 3]
    # The largest component is found once for each vector, also where vectors are joined by band.
    joined = banded.join(spark.range(5).selectExpr("int(id) AS band"), "band")
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("array_max") == 1


def test_a_search_compares_a_query_with_a_node_once(monkeypatch):
    vectors = ann.on_sphere(np.random.default_rng(8).normal(size=(1000, 8)))
    graph, einsum, made = ann.SmallWorld(vectors), np.einsum, []

    def counted(*args):
        made.append(einsum(*args))
        return made[-1]

    monkeypatch.setattr(np, "einsum", counted)
    found = graph.search(vectors[:50])
    # The upper levels hold a tenth of the nodes again at most.
    assert sum(x.size for x in made) <= 50 * 1000 * 1.1
    nearest = np.argsort(-(vectors[:50] @ vectors.T), axis=1)[:, :20]
    assert np.mean([len({*a} & {*b[:20]}) for a, b in zip(nearest.tolist(), found.tolist())]) > 19


def test_neighbours_in_a_shard_with_shared_vectors_and_repeated_queries():
    # Ids 0 to 5 share a vector; query 3 comes with two vectors.
    vectors = [[1.0, 0.0]] * 6 + [[0.0, 1.0], [0.6, 0.8]]
    shard = ann._build(ann.pd.DataFrame({"vec_id": range(8), "embedding": vectors, "shard": 0, "size": 2, "band": 0}))
    queries = ann.pd.DataFrame({"vec_id": [3, 3, 9], "embedding": [[1.0, 0.0], [0.0, 2.0], [-1.0, 0.0]]})
    found = ann._searcher(3)(queries, shard)
    assert found["query_id"].tolist() == [3] * 6 + [9] * 3
    assert found["vec_id"].tolist() == [0, 1, 2, 6, 7, 0, 6, 7, 0]
    assert np.allclose(found["score"], [1, 1, 1, 2, 1.6, 0, 0, -0.6, -1])
