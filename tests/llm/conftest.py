import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    from churnlab.llm.lattice import read_vocabulary

    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


#: Rows that every operator must take: NULL, empty and blank texts, NULL lang and source.
ODD = [(900, None, None, None), (901, "", "en", None), (902, " \t\n", None, "a"), (903, "Ω", "en", "a")]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(rows, odd=True):
        """Documents from (doc_id, text) or (doc_id, text, lang, source), with an extra column
        named like one that operators use."""
        rows = [(*r, None, "a") if len(r) == 2 else r for r in rows] + ODD * odd
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        return docs.selectExpr("*", "-1 as n", "'x' as score", "0 as start", "'y' as block")

    return make
