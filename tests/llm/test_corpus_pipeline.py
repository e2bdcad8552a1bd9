import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_odd_rows(spark, docs, clashing, no_docs):
    for rows in (docs, clashing, no_docs):
        kept = rows
        for name, stage in corpus_pipeline.STAGES:
            before, kept = kept, stage(spark, kept, "")
            if name != "tokens":
                assert kept.schema.names == before.schema.names
                given = set(kept.schema.names) - set(docs.columns)
                assert kept.where(" OR ".join([f"{c} != 'given'" for c in given] or ["false"])).count() == 0
        assert kept.count() == 0 or kept.agg(F.min("n_tokens")).first()[0] > 0


def test_clean_documents_stay_and_copies_go(spark, docs):
    known = corpus_pipeline.known_language(spark, docs, "")
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in known.collect()} <= {90, 91, 92, 93, 94, 96}
    single = {r.doc_id for r in corpus_pipeline.without_near_copies(spark, known, "").collect()}
    assert 60 in single and not single & set(range(61, 90))


def test_text_of_unlearned_languages_goes(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang", "source", "n_chars")
    foreign = [
        "Wczoraj wieczorem poszliśmy do kina, a potem długo rozmawialiśmy o książkach, które każdy z nas ostatnio przeczytał",
        "Eilen illalla menimme elokuviin ja sen jälkeen puhuimme pitkään kirjoista, joita jokainen meistä oli lukenut",
        "Dün akşam sinemaya gittik ve sonra her birimizin son zamanlarda okuduğu kitaplar hakkında uzun uzun konuştuk",
        "xqzv kjwpt bvmxz qqlrf zzkpw vjxhc wqmtz pfkxj gzvbq xkcdw jvqpz mwxzk",  # made-up gibberish
    ]
    short = ["The train leaves at nine and we have to be there early", "Thank you", "Wir gehen heute in den Garten", "Nous sommes dans la maison"]
    added = spark.createDataFrame([(-1 - i, t, None, "s", len(t)) for i, t in enumerate(foreign + short)], docs.schema)
    known = {r.doc_id for r in corpus_pipeline.known_language(spark, docs.union(added), "").select("doc_id").collect()}
    assert {i for i in known if i < 0} == {-5, -6, -7, -8}
    assert known >= {r.doc_id for r in docs.where("lang IS NOT NULL AND n_chars > 0").select("doc_id").collect()}
