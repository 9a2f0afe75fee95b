"""Command line: run one job over a data folder and write its result.

    python -m tradelens JOB DATA_DIR OUTPUT [--format parquet|csv|json]
    python -m tradelens --list

DATA_DIR holds one <table>.parquet per input table.  Jobs that keep tables
or checkpoints use ``spark.checkpoint.dir`` (pass it with --conf).
"""

from __future__ import annotations

import argparse
import sys

from tradelens.plans import analytics, compare, fallback, pairs, records, reports, store
from tradelens.session import build_session

JOBS = {
    "match_retrade": pairs.match_retrade,
    "match_direct": pairs.match_direct,
    "match_expanded": pairs.match_expanded,
    "match_validated": pairs.match_validated,
    "match_validated_expanded": pairs.match_validated_expanded,
    "match_deduplicated": pairs.match_deduplicated,
    "match_stored": pairs.match_stored,
    "match_nearest_year": fallback.match_nearest_year,
    "match_code_level": fallback.match_code_level,
    "filter_years": pairs.filter_years,
    "validated_expanded_report": pairs.validated_expanded_report,
    "compare_join_strategies": compare.compare_join_strategies,
    "profile_pair_counts": compare.profile_pair_counts,
    "parse_trade_lines": records.parse_lines,
    "validate_records": records.validate_trade_records,
    "validate_lines": records.validate_lines,
    "normalize_flow": records.normalize_flow,
    "drop_repeated_deliveries": records.drop_repeated_deliveries,
    "latest_trade_records": records.latest_trade_records,
    "merge_trade_deliveries": records.merge_trade_deliveries,
    "encode_trade_keys": records.encode_trade_keys,
    "decode_trade_keys": records.decode_trade_keys,
    "expand_random": records.expand_random,
    "leading_zero_code_conflicts": records.leading_zero_code_conflicts,
    "dedup_exports_last": records.dedup_exports_last,
    "cluster_records": records.cluster_records,
    "sort_pairs_by_import": records.sort_pairs_by_import,
    "take_first_lines": records.take_first_lines,
    "group_partners": reports.group_partners,
    "flow_statistics": reports.flow_statistics,
    "group_fanout_report": reports.group_fanout_report,
    "yearly_match_summary": reports.yearly_match_summary,
    "country_pair_affinity": reports.country_pair_affinity,
    "country_year_totals": reports.country_year_totals,
    "top_pairs_per_group": reports.top_pairs_per_group,
    "take_first_pairs": reports.take_first_pairs,
    "exporter_recommendations": reports.exporter_recommendations,
    "importer_recommendations": reports.importer_recommendations,
    "new_partners_by_year": reports.new_partners_by_year,
    "partner_persistence": reports.partner_persistence,
    "load_export_store": store.load_export_store,
    "append_export_store": store.append_export_store,
    "upsert_export_store": store.upsert_export_store,
    "upsert_directory": store.upsert_directory,
    "get_store_rows": store.get_store_rows,
    "read_store_groups": store.read_store_groups,
    "scan_store_prefix": store.scan_store_prefix,
    "scan_directory_cells": store.scan_directory_cells,
    "audit_export_store": store.audit_export_store,
    "reconcile_export_store": store.reconcile_export_store,
    "repair_export_store": store.repair_export_store,
    "write_export_manifest": store.write_export_manifest,
    "approx_distinct_partners": analytics.approx_distinct_partners,
    "approx_top_countries": analytics.approx_top_countries,
    "approx_weight_quantiles": analytics.approx_weight_quantiles,
    "sample_pairs": analytics.sample_pairs,
    "country_trade_rank": analytics.country_trade_rank,
    "recommend_commodities_for_importer": analytics.recommend_commodities_for_importer,
    "forecast_import_weight": analytics.forecast_import_weight,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradelens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in JOBS:
        parser.print_usage()
        return 2
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, **conf)
    result = JOBS[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        getattr(writer, args.format)(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
