"""End-to-end CLI tests covering scheduled jobs and ad hoc queries."""

from __future__ import annotations

import logging

import pytest

from martsmith.cli import main
from martsmith.commands import COMMANDS
from martsmith.sources import cafe
from martsmith.sources.mall import Mall


@pytest.fixture
def run(spark, capsys, caplog):
    """Return a helper that runs a CLI command with keyword options and returns its stdout."""
    caplog.set_level(logging.INFO, "martsmith")

    def run_command(command: str, **options: object) -> str:
        arguments = [command]
        for name, value in options.items():
            arguments += [
                f"--{name.replace('_', '-')}",
                *([] if value is True else [str(value)]),
            ]
        main(arguments, spark)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and "-dir" in capsys.readouterr().out


def test_queries_are_listed_and_accept_as_of_date(run, small_data):
    assert "mall.daily_sales " in run("queries")
    assert "|6 " in run(
        "query",
        name="monitoring.month_seasonal",
        input_dir=small_data,
        as_of="2024-06-30",
    )
    assert "2024-06-30" in run(
        "query", name="monitoring.volume", input_dir=small_data, as_of="2024-06-30"
    )
    with pytest.raises(SystemExit, match="no query"):
        run("query", name="mall.valid", input_dir=small_data)


def test_query_result_is_published_and_read_back(run, spark, small_data, tmp_path):
    table_dir = tmp_path / "night"
    order_count = f"|{Mall(spark, small_data).orders.count()} "
    assert order_count in run(
        "query",
        name="monitoring.night_orders",
        input_dir=small_data,
        table_dir=table_dir,
    )
    assert order_count in run(
        "sql", store_dir=tmp_path, statement="SELECT total_order_count FROM night"
    )
    assert order_count in run("table-read", table_dir=table_dir, version=1)
    assert "replace" in run("table-history", table_dir=table_dir)


def test_metrics_are_built_and_queried(run, small_data, tmp_path):
    run("metrics-build", input_dir=small_data, output_dir=tmp_path, as_of="2024-12-31")
    request = '{"metrics": ["revenue"], "grain": "year", "start": "2024-01-01", "end": "2024-12-31"}'
    output = run("metrics-ask", star_dir=tmp_path, request=request)
    assert "2024-01-01" in output and "2023-01-01" not in output


def test_cafe_and_lake_jobs_run_end_to_end(run, spark, awkward_data, tmp_path):
    exports_dir = cafe.export_archive(spark, awkward_data)
    run_at = "2024-01-01T09:00+09:00"
    run(
        "cafe-ingest-transactions",
        input_dir=exports_dir,
        output_dir=tmp_path / "marts",
        run_at=run_at,
    )
    assert run("cafe-build-on-arrival", output_dir=tmp_path / "marts", now=run_at) == ""
    run(
        "cafe-ingest-master-data",
        input_dir=exports_dir,
        output_dir=tmp_path / "marts",
        run_at=run_at,
    )
    assert "known_customers" in run(
        "cafe-build-on-arrival", output_dir=tmp_path / "marts", now=run_at
    )
    assert "returning_customers" in run(
        "cafe-refresh",
        input_dir=exports_dir,
        output_dir=tmp_path / "marts",
        run_at=run_at,
    )

    assert (
        int(
            run(
                "lake-append-orders",
                exports_dir=exports_dir,
                table_dir=tmp_path / "orders",
                batch_no=1,
            )
        )
        > 0
    )
    dir_options = {
        "exports_dir": exports_dir,
        "order_table_dir": tmp_path / "orders",
        "table_dir": tmp_path / "summary",
    }
    assert "create" in run(
        "lake-merge-customers", batch_no=1, erase=True, **dir_options
    )

    run(
        "stream-cafe-orders",
        input_dir=f"{exports_dir}/{cafe.ORDERS}",
        output_dir=tmp_path / "live",
    )
    assert "|6 " in run(
        "sql", store_dir=tmp_path / "live", statement="SELECT max(batch_no) FROM orders"
    )


def test_mall_jobs_run_end_to_end(run, spark, small_data, tmp_path):
    dir_options = {"input_dir": small_data, "output_dir": tmp_path / "output"}
    orders = Mall(spark, small_data).orders
    orders.selectExpr("order_id", "'cancelled' AS order_status").write.parquet(
        str(tmp_path / "updates")
    )
    orders.limit(0).write.parquet(str(tmp_path / "inserts"))
    run(
        "mall-change-orders",
        updates_dir=tmp_path / "updates",
        inserts_dir=tmp_path / "inserts",
        **dir_options,
    )
    run("mall-snapshot", as_of="2024-12-31", extracted_at="2024-04-01", **dir_options)
    statement = "SELECT DISTINCT order_status, version_no FROM orders JOIN mall_customer_history USING (customer_id)"
    assert "|cancelled   |1 " in run(
        "sql", store_dir=tmp_path / "output", statement=statement
    )

    assert "column_name" in run(
        "quality-check-drift", against_declared=True, **dir_options
    )
    assert "row_age" in run(
        "quality-check-columns", now="2025-01-01", strict=True, **dir_options
    )
    assert "mall_product_profit" in run(
        "quality-build-gated", as_of="2024-12-31", repair=True, **dir_options
    )
    run("volume-learn", now="2024-12-01", **dir_options)
    assert (
        run(
            "volume-score",
            start="2024-12-01T00:00",
            end="2024-12-01T03:00",
            **dir_options,
        ).count("2024-12-01")
        == 3
    )
