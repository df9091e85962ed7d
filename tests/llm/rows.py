"""Small document tables for the tests; all texts are made up."""

ODD_TEXTS = [
    None, "", " ", "a", "The  quick\nbrown fox, it's DON'T!! don't.", "ünïcode ça größe ÀÉ año 日本語",
    "end.*** <|endoftext|> <|ENDOFTEXT|>", "word " * 3000, "x" * 5000, "12,345.67\x00\x1f tab\tnew\r\n",
    "same text", "same text", "ΑΣ İ ½ é z q",
]


def documents(spark, texts, first_id=0):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(first_id + i, t, None, "s", None, i, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
              "length int, ids string, score double")
