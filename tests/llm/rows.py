"""Small tables with odd rows, and plain restatements of the splitting rules."""

import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"

# (doc_id, text): null and repeated ids, null, empty and blank texts, a long text, repeated rows.
ODD = [(1, TEXT), (2, TEXT), (2, TEXT), (3, TEXT.upper() + " more"), (4, None), (5, ""), (6, " \n\t\n "),
       (7, "short"), (8, "short"), (None, "a text without an id"), (9, "é ß ñ \U0001F600 Ünïcode, words."),
       (10, "long " * 30000), (11, "x" * 300000), (2, "another text under a repeated id")]
SCHEMA = "doc_id long, text string, block string, shard string, id string, row string"


def odd_documents(spark, rows=ODD):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "b", "s", "i", "r") for i, t in rows], SCHEMA)


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").translate(LOWER).encode())
