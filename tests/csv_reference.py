"""Brute-force CSV reading with Python's csv module, for checking the Spark reader."""

from __future__ import annotations

import csv
import io

import pandas as pd

LOG_COLUMNS = ["timestamp", "user", "event", "status", "ip", "message"]
MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
           "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


def file_texts(lines: pd.DataFrame) -> dict[str, str]:
    out = {}
    for name, g in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        out[name] = "".join(g["text"])
    return out


def scan(lines: pd.DataFrame, tokens: bool = True) -> pd.DataFrame:
    rows = []
    for name, text in file_texts(lines).items():
        if text.startswith("﻿"):
            text = text[1:]
        reader = csv.reader(io.StringIO(text, newline=""))
        header = None
        n = 0
        for rec in reader:
            if not rec:
                continue
            if header is None:
                header = rec
                continue
            n += 1
            rec = [v.replace("\r\n", "\n") for v in rec]
            row = {"file_name": name, "record_no": n}
            for c in LOG_COLUMNS:
                if c in header and header.index(c) < len(rec):
                    v = rec[header.index(c)]
                    row[c] = None if (tokens and v in MISSING) else v
                else:
                    row[c] = None
            rows.append(row)
    return pd.DataFrame(rows, columns=["file_name", "record_no", *LOG_COLUMNS])
