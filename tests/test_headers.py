"""CSV columns that are ignored or missing on load are reported. All test files are synthetic."""

from collections import Counter

from tallybook.plans.inbox import csv_column_account
from tallybook.session import configured
from tallybook.sources.headers import column_account
from tallybook.sources.inbox import FolderInbox
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_reference_sql,
    write_books,
)
from tests.test_encodings import save_file
from tests.test_stray_quotes import SMALL_SPLITS, to_inbox_rows


def test_reports_all_columns_and_detects_misspelled_headers(spark, tmp_path):
    files = {
        "a": 'odběratel, NAZEV ,id,sídla,odběratel,,Odběratel\nx,X,1,Aš,y,,z\nx,"",2,"A,\nB",,!,\nshort\nx,"X,3,,,,\n',
        "b": "odběratel;název\nx;X\n",
        "header alone": "odběratel,jméno\n",
    }
    folder = write_books(
        tmp_path, inbox_files=to_inbox_rows(files, "clients"), time_files=[]
    )
    report_df = csv_column_account(spark, folder)
    assert collect_multiset(report_df.drop("file_kind")) == Counter(
        [
            ("a", 2, "odběratel", 1, "read", 2, None),
            ("a", 2, " NAZEV ", 2, "ignored", 1, "název"),
            ("a", 2, "id", 3, "ignored", 2, None),
            ("a", 2, "sídla", 4, "ignored", 2, "sídlo"),
            ("a", 2, "odběratel", 5, "repeated", 1, None),
            ("a", 2, None, 6, "ignored", 1, None),
            ("a", 2, "Odběratel", 7, "ignored", 1, None),
            *(
                ("a", 2, name, None, "absent", 0, None)
                for name in ("název", "ič", "dič", "sídlo")
            ),
            ("b", 1, "odběratel;název", 1, "ignored", 1, None),
            *(
                ("b", 1, name, None, "absent", 0, None)
                for name in ("odběratel", "název", "ič", "dič", "sídlo")
            ),
        ]
    )
    assert_matches_sql(report_df, folder, get_reference_sql("csv_column_account"))


def test_counts_spreadsheet_column_values_across_splits(spark, tmp_path):
    text = "odběratel;Zacatek\r\n" + "žula, a.s.;1.2.2020\r\nčedič;\r\n" * 50
    source = FolderInbox(
        spark,
        save_file(tmp_path, "zacatky.csv", text.encode("cp1250")),
        spreadsheets=True,
    )
    with configured(spark, SMALL_SPLITS):
        report_df = column_account(source, "history")
    assert collect_multiset(report_df.drop("file_kind", "file_name")) == {
        (100, "odběratel", 1, "read", 100, None): 1,
        (100, "Zacatek", 2, "ignored", 50, "začátek"): 1,
        (100, "začátek", None, "absent", 0, None): 1,
    }
