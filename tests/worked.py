"""A folder of tiny tables whose results can be worked out by hand; all texts are made up."""

from datetime import datetime

DAY = datetime(2024, 5, 1)
POSTS = [(1, "Hola @ana mira http://a.b #Paz", "control"), (2, "xq NO", "riesgo"), (3, None, "control"),
         (4, "hola hola casa", None), (5, "Canción #paz #Sol", "control"), (6, "MaÃ±ana NA \"x\",\ny", "riesgo")]
TEST = [(11, "hola casa", "control"), (12, "xq", "NA")]
OUTPUTS = [("m", 11, "control", "control", 0.2), ("m", 12, "riesgo", "control", 0.4), ("m", 13, "riesgo", "riesgo", 0.9),
           ("m", 14, "control", "riesgo", 0.3), ("m", 15, None, "riesgo", 0.3)]
CELLS = [("A1", "s", "0"), ("B1", "s", "1"), ("A2", "s", "2"), ("B2", "inlineStr", "riesgo"), ("A4", "n", "7")]


def write_tables(spark, folder: str) -> str:
    """Write the tables as Parquet and return ``folder``."""
    tables = {
        "posts_train": ([(*p, "a.xlsx", DAY, DAY) for p in POSTS],
                        "row_id long, tweet_text string, class string, source_file string, created_at timestamp_ntz, "
                        "loaded_at timestamp_ntz"),
        "posts_test": ([(*p, DAY) for p in TEST], "row_id long, tweet_text string, class string, received_at timestamp_ntz"),
        "model_outputs": (OUTPUTS, "model_name string, row_id long, real string, predicted string, score double"),
        "slang_terms": ([("xq", "porque", "abreviatura")], "term string, expansion string, category string"),
        "sheet_cells": ([("w.xlsx", "Hoja1", 1, *c) for c in CELLS], "file_name string, sheet_name string, sheet_pos int, "
                        "cell_ref string, cell_type string, raw_value string"),
        "shared_strings": ([("w.xlsx", i, t) for i, t in enumerate(["tweet_text", "class", "MaÃ±ana"])],
                           "file_name string, string_idx int, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
