"""Raw snapshots keep every value, and a rerun replaces only its own date."""

import datetime as dt
import os
from inputs import export_row

# Made-up rows with the awkward values a delimited file must survive.
ODD_ROWS = [
    export_row(id="tt1", tituloPincipal='Say "hi" | bye', genero=" Drama,", nomeArtista=" Zé Ninguém "),
    export_row(id="tt2", tituloPincipal="", tituloOriginal=None, anoLancamento="\\N", nomeArtista="山田 🎬"),
    export_row(id="tt2", tituloPincipal="", tituloOriginal=None, anoLancamento="\\N", nomeArtista="山田 🎬"),
    export_row(id="tt3", tituloPincipal="a,b;c:d", notaMedia="6,4", personagem="\\", nomeArtista="Ana\tLima"),
    export_row(id="tt4", tituloPincipal='""', profissao="actor,soundtrack"),
    export_row(id="tt5", tituloPincipal="two\nlines", personagem="cr\r\nlf", nomeArtista="|"),
]


def as_multiset(df):
    return sorted(tuple("<null>" if v is None else v for v in r) for r in df.collect())


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    """Made-up fields with line breaks and escape characters survive in a file that splits."""
    from cinelake.sources.delimited import read_delimited, write_delimited

    texts = ["a\nb", "\x1b", "\x1bn", "\x1b\n\r\n\x1be", "\\N", "\\n", None, "", '"\n"', "x" * 200]
    rows = [(str(i), texts[i % len(texts)]) for i in range(3000)]
    frame = spark.createDataFrame(rows, "id string, text string").coalesce(1)
    write_delimited(frame, str(tmp_path / "one"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
        back = read_delimited(spark, str(tmp_path / "one"), ["id", "text"])
        assert len(back.inputFiles()) == 1 and back.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, back.collect()), key=lambda r: int(r[0])) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
