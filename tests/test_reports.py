import pytest

from oracle import assert_matches
from razao.operators import  categories
from razao.plans import  reporting


def test_export_reports_writes_two_stamped_files(spark, sf_small, scratch):
    import csv
    import datetime as dt
    import os

    out = reporting.export_reports(spark, sf_small, out_dir=scratch,
                                   run_ts=dt.datetime(2025, 4, 3, 17, 4, 28))
    rows = out.collect()
    assert sorted(os.listdir(scratch)) == ["categorias_20250403_170428.csv",
                                            "mensal_20250403_170428.csv"]
    with open(os.path.join(scratch, "mensal_20250403_170428.csv"), encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["Mês", "Qtd Transações", "Total", "Média"]
    months = [r.key for r in rows if r.report == "mensal"]
    assert [line[0] for line in lines[1:]] == sorted(months, reverse=True)
    with open(os.path.join(scratch, "categorias_20250403_170428.csv"), encoding="utf-8") as fh:
        cat_lines = list(csv.reader(fh))
    assert cat_lines[0] == ["Categoria", "Qtd Transações", "Total", "Média"]
    totals = [float(line[2]) for line in cat_lines[1:]]
    assert totals == sorted(totals)
    assert len(cat_lines) - 1 == len([r for r in rows if r.report == "categorias"])
