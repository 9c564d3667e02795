"""Document operators against brute force on small tables with odd rows."""

import hashlib
import itertools
import random
from base64 import b64encode

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.llm import decontamination, near_duplicates, secrets, sharding, token_files

SCHEMA = "doc_id long, text string, kept string"


def _texts() -> list[str | None]:
    draw = random.Random(5)
    base = [" ".join(draw.choice("abcdefghij") + draw.choice("klmnop") for _ in range(90)) for _ in range(4)]
    texts: list[str | None] = [None, "", " \n ", "lone", "Lone", "two words", *base, base[0].upper()]
    for text in base:
        for changes in (1, 2, 4, 9, 15):
            words = text.split()
            for i in draw.sample(range(90), changes):
                words[i] = "changed"
            texts.append(" ".join(words))
    return [*texts, "again " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    # "kept" clashes with a result column
    rows = [(i, t, "own") for i, t in enumerate(_texts())] + [(3, "lone", "own"), (None, "no id", "own")]
    return spark.createDataFrame(rows, SCHEMA)


def _components(size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in enumerate(_texts()):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize(("size", "similarity"), [(3, 0.85), (5, 0.8)])
def test_near_duplicates_match_brute_force(docs, size, similarity):
    found = near_duplicates.near_duplicate_groups(docs, size, similarity).collect()
    expected = _components(size, round(100 * similarity))
    assert len(found) == docs.count()
    for row in found:
        assert row.component_id == expected.get(row.doc_id)
        assert row.kept == (row.doc_id == row.component_id)


def test_dropping_near_duplicates_keeps_one_of_each_group(docs):
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(_components(5, 80).values()))
    assert None in ids


def test_dropping_judges_null_and_repeated_ids_by_their_texts(spark):
    text = lambda name: " ".join(f"{name}{j}" for j in range(60))
    rows = [(1, text("a")), (None, text("a") + " more"), (None, text("b")), (None, text("c")), (None, text("c") + " more"), (None, text("d")), (None, text("d"))]
    rows += [(7, text("a") + " other"), (7, text("e")), (8, text("f")), (8, text("f")), (None, None), (None, "")]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, "-" if r.text is None else r.text[:1]) for r in left)
    assert found == [(0, ""), (0, "-"), (0, "b"), (0, "c"), (0, "d"), (1, "a"), (7, "e"), (8, "f")]


def test_oversized_buckets_lose_no_link(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(60) if j != i)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = near_duplicates.signatures(docs, 3).select(F.col("set_hash").alias("node"), "signature")
    nodes = {r.node for r in near_duplicates.candidate_links(sets, 0.85, most=4).select(F.explode(F.array("a", "b")).alias("node")).collect()}
    assert nodes == {r.node for r in sets.collect()}


def test_benchmark_words_match_brute_force(spark, docs):
    texts = _texts()
    items = [("b", " ".join(texts[6].split()[10:25])), ("a", "TWO, words!"), ("c", None), ("d", texts[6]), (None, "lone")]
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"), window=10)
    windows = {}
    for item, text in items:
        words = (text or "").lower().replace(",", "").replace("!", "").split()
        n = min(10, len(words))
        for j in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[j : j + n]), set()).add(item)
    for row in found.collect():
        words, hits, names = (row.text or "").lower().split(), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if tuple(words[j : j + n]) in windows:
                    hits |= set(range(j, j + n))
                    names |= windows[tuple(words[j : j + n])]
        assert (row.n_words, row.hit_words, row.item_ids) == (len(words), sorted(hits), sorted(names - {None}))
        assert row.contaminated == bool(hits)
        assert {m.item_id: (m.length, m.word, m.item_word) for m in row.matches} == _longest(words, items)


def _longest(words, items):
    """Brute force: the longest run of words shared with each item, the first one of equal length."""
    out = {}
    for item, text in items:
        own = (text or "").lower().replace(",", "").replace("!", "").split()
        runs = []
        for i, j in itertools.product(range(len(words)), range(len(own))):
            n = next((n for n in range(len(own) - j) if i + n >= len(words) or words[i + n] != own[j + n]), len(own) - j)
            if n >= min(10, len(own)):
                runs.append((-n, i, j))
        if runs:
            n, i, j = min(runs)
            out[item] = (-n, i, j)
    return out


def test_removing_contaminated_documents_keeps_columns(spark, docs):
    left = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, "lone")], "item_id long, text string"))
    assert left.columns == docs.columns
    assert left.count() == docs.count() - 3
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, empty).count() == docs.count()


# Made-up credentials: none of them opens anything.
CLEAN_HEX = "00" * 15
JWT = "eyJhbGciOiAiSFMyNTYifQ.eyJzdWIiOiAiMSJ9.c2ln"  # {"alg": "HS256"} and {"sub": "1"}
NOT_JWT = "eyJhIjogMX0.eyJzdWIiOiAiMSJ9.c2ln"  # the header names no algorithm


def test_secrets_are_confirmed_by_structure():
    kinds = lambda text: [k for k, _, _ in secrets.find_secrets(text)]
    assert kinds("Password = 'abc12' PASSWD: abc123") == ["assign"]
    assert secrets.find_secrets("é token=abcdef") == [("assign", 2, 14)]
    assert kinds("AKIA" + "A" * 15) == [] and kinds("AKIA" + "A" * 16) == ["access"]
    assert kinds(CLEAN_HEX) == ["hex"]
    assert kinds(JWT) == ["jwt"] and kinds(NOT_JWT) == []


def test_key_encodings_need_fitting_lengths():
    numbers = b"".join(bytes([2, 1, i]) for i in (0, 5, 17, 3, 2, 1))
    key = bytes([0x30, len(numbers)]) + numbers
    assert secrets.is_der_key(key)
    assert not secrets.is_der_key(key[:-1]) and not secrets.is_der_key(key + b"\0")
    field = lambda x: len(x).to_bytes(4) + x
    assert secrets.is_ssh_key(field(b"ssh-ed25519") + field(b"k" * 32))
    assert not secrets.is_ssh_key(field(b"ssh-ed25519") + b"\0\0\1\0k")
    assert [k for k, _, _ in secrets.find_secrets(key.hex() + "")] == ["hex", "der"]


def test_keys_end_where_the_next_line_is_not_theirs():
    # made-up keys of counted bytes
    field = lambda x: len(x).to_bytes(4) + x
    ssh = [b64encode(field(b"ssh-ed25519") + field(bytes([i]) * 32)).decode() for i in (1, 2)]
    numbers = b"".join(bytes([2, 9, *range(i, i + 9)]) for i in range(1, 9))
    der = b64encode(bytes([0x30, len(numbers) + 3, 2, 1, 0]) + numbers).decode().rstrip("=")
    found = lambda text: [(k, text[a:b]) for k, a, b in secrets.find_secrets(text) if k in ("der", "ssh")]
    assert found(f"KEY={der}\nDB_HOST=x") == [("der", der)]
    wrapped = f"{der[:64]}\n{der[64:]}"
    assert found(f"{wrapped}\nDB_HOST=x") == [("der", wrapped)]
    assert found(f"ssh-ed25519 {ssh[0]}\nssh-ed25519 {ssh[1]}\n") == [("ssh", key) for key in ssh]
    assert found("\n".join(ssh)) == [("ssh", key) for key in ssh]
    assert found("x" * 50 + f"\n{ssh[0]}\nend") == [("ssh", ssh[0])]
    private = b64encode(b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(b"p" * 51) + field(b"s" * 90)).decode().rstrip("=")
    assert ("ssh", private) in found(f"{private}\n" + "a" * ((1 - len(private)) % 4) + "_x")


def test_secret_columns_cover_every_row(docs):
    assert secrets.secret_spans(docs).where(F.size("secrets") == 0).count() == docs.count()


def test_token_files_round_trip(spark, docs, tmp_path):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    odd = docs.unionByName(spark.createDataFrame([(900, "a  b\n c's  　 1!?\n\nx ", ""), (901, " x", ""), (902, "one<|endoftext|> two", "")], SCHEMA))
    root = f"file://{tmp_path}/tokens"
    token_files.write_token_files(odd, root, path, end_id=2, sequence_length=64)
    field = token_files.StructField("digest", token_files.StructType().add("x", "string")["x"].dataType)
    found = token_files.map_documents(spark, root, field, lambda ids: hashlib.md5(ids.astype("<u4").tobytes()).hexdigest()).collect()
    texts = {(r.doc_id, r.text) for r in odd.collect()}
    expected = sorted((hashlib.md5(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()).hexdigest() for _, t in texts))
    assert sorted({r.digest for r in found}) == sorted(set(expected))
    at = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == at
        at += row.n_tokens
    ids = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    file = token_files.TokenFile(root, found[0].file)
    tokens, mask = file.sequence(0)
    assert len(tokens) == len(mask) == 64


def test_shards_are_balanced_and_movement_is_confined(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    tree = sharding.balanced_tree(16)
    heavier = {**tree, "region1": {**tree["region1"], "rack1": dict.fromkeys(tree["region1"]["rack1"], 2.0)}}
    key = sharding.document_key(rows)
    placed = rows.select(*[sharding.shard_of(key, t).alias(n) for n, t in (("old", tree), ("grown", sharding.with_shard(tree, 16)), ("heavier", heavier))])
    counts = [r["count"] for r in placed.groupBy("old").count().collect()]
    assert len(counts) == 16 and min(counts) > 1000 and max(counts) < 1500
    moved = placed.where("old != grown")
    assert 900 < moved.count() < 1500 and moved.where("grown != 16").count() == 0
    # keys move into the heavier rack's region, never between the shards of the other one
    assert placed.where("old != heavier and heavier < 8").count() == 0


def test_slots_are_gapless(docs):
    placed = sharding.with_slots(docs.withColumn("shard", sharding.shard_of(sharding.document_key(docs), sharding.balanced_tree(3))), rows_per_block=5)
    for row in placed.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect():
        assert row.slots == list(range(len(row.slots)))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert sharding.assign_shards(empty, sharding.balanced_tree(2)).count() == 0
    assert secrets.secret_spans(empty).count() == 0
