"""Small builders for hand-written test rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def new_dir(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"shelfmark-{label}-")


def files_under(path: str) -> dict[str, float]:
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.path.getmtime(p)
    return out


BOOK_SCHEMA = ("id long, title string, author_name string, genre string, release_year long, "
               "stock long, created_at timestamp_ntz, updated_at timestamp_ntz, extracted_at timestamp_ntz")
RENT_SCHEMA = ("id long, book_id long, library_member_id long, rent_date timestamp_ntz, "
               "return_date timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz, "
               "extracted_at timestamp_ntz")
MEMBER_SCHEMA = ("id long, name string, date_of_birth timestamp_ntz, created_at timestamp_ntz, "
                 "updated_at timestamp_ntz, extracted_at timestamp_ntz")
