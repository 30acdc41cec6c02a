"""Tests for the CLI, using synthetic CSV files."""

import pytest

from cohortforge import cli
from cohortforge.config import (
    RECIPES,
    ClusterOptions,
    EmbeddingOptions,
    PreparationOptions,
)
from cohortforge.sources.results import ResultFolder
from cohortforge.sources.tables import table_path
from tests.builders import csv_line, make_edge_case_retail_tables


def parse_run_options(flags):
    argv = f"segment --sales s --customers c --products p {flags}".split()
    return cli.run_options(cli.build_parser().parse_args(argv))


def test_explicit_flags_match_equivalent_recipe():
    flags = "--embedding neighbors --clusterer density --min-cluster-size 40 --keep-noise --log-monetary"
    assert (
        parse_run_options(flags)
        == parse_run_options("--recipe neighbor_density")
        == RECIPES["neighbor_density"]
    )


def test_flags_override_recipe():
    options = parse_run_options(
        "--recipe target_weighted --no-log-monetary --seed 7 --malls A,B"
    )
    assert (
        not options.preparation.log_monetary
        and options.preparation.target_weight == 0.3
    )
    assert (
        options.clustering.seed,
        options.embedding.seed,
        options.features.malls,
    ) == (7, 42, ("A", "B"))


@pytest.mark.parametrize(
    "options, values",
    [
        (ClusterOptions, {"algorithm": "ward"}),
        (ClusterOptions, {"kmin": 9}),
        (EmbeddingOptions, {"neighbors": 1}),
        (PreparationOptions, {"cap_percentile": 101}),
    ],
)
def test_invalid_options_are_rejected(options, values):
    with pytest.raises(ValueError, match=next(iter(values))):
        options(**values)


def test_segment_command_with_csv_input(spark, tmp_path, out_dir, capsys):
    tables = make_edge_case_retail_tables()
    files = {
        "sales": [
            "Invoice no,Customer id,Invoice date,Shopping mall,Product id list,Payment method"
        ],
        "customers": [
            "Customer id,Gender,Age,Payment method",
            *map(csv_line, tables["shoppers"]),
        ],
        "products": ["Product id,Category,Price", *map(csv_line, tables["products"])],
    }
    files["sales"] += [
        csv_line([*row[1:6], ["Cash", "Credit Card"][row[0] % 2]])
        for row in tables["invoices"]
    ]
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    input_args = [f"--{name}={tmp_path / name}.csv" for name in files]
    flags = "--kmin 4 --kmax 4 --robust-scale --resume --payment-per-sale"
    cli.main(["segment", *input_args, "--out-dir", out_dir, *flags.split()])
    assert "best K: 4" in capsys.readouterr().out
    assert ResultFolder(spark, out_dir).latest_run().read_table("summary").count() == 4
    shares_df = (
        ResultFolder(spark, out_dir)
        .latest_run()
        .read_table("labels")
        .select("pay_cash_share")
    )
    assert any(0 < share < 1 for (share,) in shares_df.collect())


def test_features_command_with_parquet_input(spark, odd_dir, out_dir):
    input_args = [
        f"--{flag}={table_path(odd_dir, table)}" for flag, table in cli.INPUTS.items()
    ]
    cli.main(
        [
            "features",
            *input_args,
            "--input-format",
            "parquet",
            "--out-dir",
            out_dir,
            "--price-bins",
            "6",
        ]
    )
    assert "price_bin_5" in ResultFolder(spark, out_dir).read_table("features").columns
