"""The corpus pipeline as a whole, on documents whose fate is known."""

from __future__ import annotations

import random

import corpus_pipeline
from voucherlake.llm.byte_bpe import read_ranks
from voucherlake.llm.secret_scan import REDACTED
from voucherlake.llm.storage import tokenizer_file


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    # Made-up words, insults and credentials.
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcdelmnorst", k=rng.randrange(3, 9))) for _ in range(400)]
    some = lambda n: " ".join(rng.choices(plain, k=n))
    texts = {i: some(80) + (f" zurk{rng.choice(plain)} on." if i % 4 == 0 else "") for i in range(400)}
    passage, key = some(20), "AKIA" + "".join(rng.choices("ABCDEFGHJKMNPQRSTUVWXYZ23456789", k=16))
    copies, leaked, secret = {400: texts[1] + " end", 401: texts[1]}, 402, 403
    texts |= copies | {leaked: f"{some(40)} {passage} {some(40)}", secret: f"{some(30)} {key} {some(30)}", 404: None, 405: ""}
    tables = {
        "documents": spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, source string"),
        "labels": spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))

    found = {r["doc_id"]: r["token_ids"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {i for i in range(400) if i % 4} | {secret, 404, 405}
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        token = {i: t for t, i in read_ranks(f.read()).items()}
    decoded = {i: b"".join(map(token.__getitem__, ids)).decode() for i, ids in found.items()}
    want = {i: texts[i] or "" for i in found} | {secret: texts[secret].replace(key, REDACTED)}
    assert decoded == want
