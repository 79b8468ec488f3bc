"""Lower-casing touches A-Z and nothing else."""

from deskbook.llm.columns import ascii_lower


def test_only_ascii_letters_are_lowered(spark):
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(c + "Z",) for c in characters], "text string")
    wrong = [r.text for r in df.select("text", ascii_lower(df["text"]).alias("low")).collect()
             if r.low != (r.text[0].lower() if r.text[0].isascii() else r.text[0]) + "z"]
    assert wrong == []
