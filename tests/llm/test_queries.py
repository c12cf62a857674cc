import os
from hashlib import sha256

from pyspark.sql import functions as F

from offerlens.llm import queries
from test_private import base


def test_personal_data_digests(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    want = []
    for r in docs.select("doc_id", "text").collect():
        spans = base(r.text or "")
        listed = ",".join(":".join(map(str, s)) for s in spans)
        want.append((str(r.doc_id), *(sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")),
                     sha256(listed.encode()).hexdigest()))
    found = queries.personal_data(spark, data_dir)
    got = found.select(F.col("doc_id").cast("string"), "n_email", "n_ip", "n_card", "n_phone", "base_sha256").collect()
    assert sorted(want) == sorted((str(r[0]), *r[1:]) for r in got)
    assert any(w[1] for w in want)
