"""Command-line interface to load monthly files into a data lake, save reports and run jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wavemart.health.questionnaire import PROFILES
from wavemart.jobs import all_jobs
from wavemart.operators.bounded import create_local_table
from wavemart.operators.codebook import Codebook
from wavemart.operators.conform import Profile
from wavemart.plans import (
    compaction,
    dictionary,
    integrity,
    loading,
    marts,
    reloads,
    suite,
    upkeep,
)
from wavemart.plans.intake import Checks, RefusedFileError
from wavemart.plans.lake import Lake
from wavemart.plans.plausibility import Tolerance
from wavemart.plans.releasing import RecordMarts, compare_releases
from wavemart.plans.survey import RELEASES, Survey
from wavemart.session import build_session
from wavemart.sources import files
from wavemart.sources.releases import Releases
from wavemart.sources.waves import ENCODINGS, UTF_8, CsvWave, build_csv_waves

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wavemart").setLevel(logging.INFO)
    try:
        result_df = arguments.handler(build_session(), arguments)
    except (RefusedFileError, integrity.LostMonthError) as error:
        raise SystemExit(str(error)) from None
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return loading.run(
        spark,
        _build_waves(arguments),
        arguments.lake,
        _load_codebook(spark, arguments),
        arguments.database,
        arguments.missing,
        arguments.strict,
        _profile(spark, arguments),
        arguments.quarantine,
        _build_tolerance(arguments),
    )


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = Lake(spark, arguments.lake)
    checks = Checks.of(arguments.strict, arguments.quarantine)
    waves = _build_waves(arguments)
    tolerance = _build_tolerance(arguments)
    rejections = loading.load_raw(
        lake, waves, arguments.missing, checks, tolerance=tolerance
    )
    if rejections:
        raise RefusedFileError("\n".join(rejections.values()))


def _conform(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = Lake(spark, arguments.lake, _profile(spark, arguments))
    loading.conform_months(
        lake, _load_codebook(spark, arguments), strict=arguments.strict
    )


def _widen(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, arguments.lake)
    dictionary_tables = Survey(spark, arguments.dictionary)
    added_questions = dictionary.add_questions(
        lake, *map(dictionary_tables.table, ["questions", "question_codes"])
    )
    loading.refresh_downstream_layers(lake)
    lake.register(arguments.database)
    return dictionary.count_answers_by_month(lake.conformed(), added_questions)


def _roll_back(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, arguments.lake)
    reloads.roll_back_months(lake, sorted(set(arguments.months)))
    lake.register(arguments.database)
    return loading.build_monthly_summary(lake)


def _correct(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame | None:
    lake = Lake(spark, arguments.lake)
    previous_release = lake.releases.in_force()
    new_release = RecordMarts(Survey(spark, lake.root), lake).draft().publish()
    lake.register_marts(arguments.database)
    return previous_release and compare_releases(
        spark, previous_release, new_release
    ).orderBy("tabela", "ano_mes")


def _releases(spark: SparkSession, arguments: argparse.Namespace) -> None:
    release_store = Releases(spark, files.join(arguments.lake, RELEASES))
    if arguments.restore is not None:
        release_store.restore(arguments.restore)
        Lake(spark, arguments.lake).register_marts(arguments.database)
    rows = (
        (
            release.number,
            release.published_at,
            name,
            table.rows,
            release.export_path(name),
        )
        for release in map(release_store.get, reversed(release_store.numbers()))
        for name, table in release.tables.items()
    )
    schema = "release_no int, published_at string, tabela string, linhas bigint, export string"
    create_local_table(spark, rows, schema).show(MAX_DISPLAY_ROWS, truncate=False)


def _verify(spark: SparkSession, arguments: argparse.Namespace) -> None:
    errors = upkeep.validate_published_files(spark, arguments.lake)
    if errors:
        raise SystemExit("\n".join(errors))
    print("Every published file is as its manifest says")


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    corrupt_df = integrity.audit(Lake(spark, arguments.lake)).filter(
        integrity.IS_CORRUPT
    )
    if not corrupt_df.isEmpty():
        corrupt_df.show(MAX_DISPLAY_ROWS, truncate=60)
        raise SystemExit(f"{arguments.lake} is damaged")
    print("Every stored row follows from the raw layer")


def _repair(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = Lake(spark, arguments.lake)
    corrupt_df = integrity.repair(lake, _build_waves(arguments)).filter(
        integrity.IS_CORRUPT
    )
    if corrupt_df.isEmpty():
        print("Nothing needed repair")
        return
    corrupt_df.show(MAX_DISPLAY_ROWS, truncate=60)
    lake.register(arguments.database)
    _audit(spark, arguments)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return compaction.compact(Lake(spark, arguments.lake), arguments.file_bytes)


def _unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in upkeep.unused_folders(spark, arguments.lake, arguments.keep):
        print(folder)


def _marts(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, arguments.lake)
    loading.refresh_marts(lake)
    return marts.reconcile_marts(lake).orderBy("tabela", "ano_mes")


def _reports(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, arguments.lake)
    custom_queries = {
        path.stem: path.read_text(encoding="utf-8") for path in arguments.sql
    }
    return suite.save_reports(lake, lake.register(arguments.database), custom_queries)


def _job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = all_jobs()[arguments.name]
    options = {
        name: _parse_job_option(job, name, text) for name, text in arguments.options
    }
    result_df = job(spark, arguments.data_dir, **options)
    if not arguments.save:
        return result_df
    result_df.write.parquet(arguments.save)
    return spark.read.parquet(arguments.save)


def _build_waves(arguments: argparse.Namespace) -> list[CsvWave]:
    months = [month for month, _ in arguments.files]
    for month in months:
        if months.count(month) > 1:
            raise SystemExit(
                f"{month} is listed more than once; put a month's parts in one folder"
            )
    csv_options = (arguments.separator, arguments.encoding, arguments.multiline)
    return build_csv_waves(dict(arguments.files), *csv_options)


def _build_tolerance(arguments: argparse.Namespace) -> Tolerance | None:
    limits = {"rows": arguments.max_row_change, "answers": arguments.max_answer_change}
    overrides = {name: limit for name, limit in limits.items() if limit is not None}
    return Tolerance(**overrides) if overrides or arguments.screen else None


def _load_codebook(spark: SparkSession, arguments: argparse.Namespace) -> Codebook:
    """Load the codebook from the lake's label tables, falling back to its stored labels."""
    return Survey(spark, Lake(spark, arguments.lake).root).codebook()


def _profile(spark: SparkSession, arguments: argparse.Namespace) -> Profile | None:
    """Load a profile from JSON, or extend a built-in one with the questions added to the lake."""
    if arguments.profile is None:
        return None
    if arguments.profile in PROFILES:
        return PROFILES[arguments.profile].extended(
            Lake(spark, arguments.lake).profile.extras
        )
    profile_json = files.read_json(spark, arguments.profile)
    if profile_json is None:
        raise SystemExit(
            f"{arguments.profile} is neither a file nor one of {', '.join(PROFILES)}"
        )
    return Profile.from_json(profile_json)


def _parse_job_option(job: Callable, name: str, text: str):
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or parameter.default is inspect.Parameter.empty:
        raise SystemExit(f"{job.__name__} has no option {name}")
    is_string_option = parameter.default is None or isinstance(parameter.default, str)
    return text if is_string_option else json.loads(text)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wavemart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_lake_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.add_argument("lake", help="the folder that holds the layers")
        command.set_defaults(handler=handler)
        return command

    run = add_lake_command(
        "run", _run, "take CSV files through all layers, or finish a stopped run"
    )
    ingest = add_lake_command("ingest", _ingest, "store CSV files as the raw layer")
    conform = add_lake_command(
        "conform", _conform, "conform the raw months that need it"
    )
    add_lake_command("marts", _marts, "bring the six marts up to date")
    reports = add_lake_command(
        "reports", _reports, "register the tables and save the report pack"
    )
    reports.add_argument(
        "--sql", nargs="*", type=Path, default=[], help="files with more reports"
    )
    widen = add_lake_command(
        "widen", _widen, "add a dictionary's questions to the conformed layer"
    )
    widen.add_argument(
        "dictionary", help="a folder with the tables questions and question_codes"
    )
    rollback = add_lake_command(
        "rollback", _roll_back, "take months back to their earlier deliveries"
    )
    rollback.add_argument("months", nargs="+", metavar="MONTH")
    correct = add_lake_command(
        "correct", _correct, "release the marts with the lake's survey_updates"
    )
    releases = add_lake_command(
        "releases", _releases, "list the releases of the marts, latest first"
    )
    releases.add_argument(
        "--restore", type=int, metavar="N", help="put release N back in force"
    )
    add_lake_command(
        "verify", _verify, "compare marts and exports with their manifests"
    )
    add_lake_command(
        "audit", _audit, "compare every stored row with what the raw layer gives"
    )
    repair = add_lake_command(
        "repair", _repair, "rewrite the months and marts that are damaged"
    )
    compact = add_lake_command(
        "compact", _compact, "merge the small files of each month"
    )
    compact.add_argument("--file-bytes", type=int, default=compaction.FILE_BYTES)
    unused = add_lake_command("unused", _unused, "list the folders that may be deleted")
    unused.add_argument("--keep", type=int, default=1, help="earlier versions to spare")

    conform.add_argument(
        "--strict", action="store_true", help="stop at a malformed code"
    )
    for command in (run, ingest, repair):
        command.add_argument("files", nargs="*", type=_pair, metavar="MONTH=CSV")
        command.add_argument("--separator", default=",")
        command.add_argument(
            "--encoding", type=str.upper, choices=ENCODINGS, default=UTF_8
        )
        command.add_argument(
            "--multiline", action="store_true", help="quotes may hold line breaks"
        )
    for command in (run, ingest):
        command.add_argument("--missing", choices=["skip", "fail"], default="skip")
        checks_group = command.add_mutually_exclusive_group()
        checks_group.add_argument(
            "--strict", action="store_true", help=Checks.STRICT.value
        )
        checks_group.add_argument(
            "--quarantine", action="store_true", help=Checks.QUARANTINE.value
        )
        command.add_argument(
            "--screen", action="store_true", help="refuse an implausible file"
        )
        for name, default_limit in (
            ("row", Tolerance.rows),
            ("answer", Tolerance.answers),
        ):
            help_text = f"screen by this limit in place of {default_limit}"
            command.add_argument(
                f"--max-{name}-change", type=float, metavar="PCT", help=help_text
            )
    for command in (run, conform):
        profile_help = (
            f"{', '.join(PROFILES)} or a JSON file; default: the one stored in the lake"
        )
        command.add_argument("--profile", help=profile_help)
    for command in (run, reports, widen, rollback, correct, releases, repair):
        command.add_argument(
            "--database", help="default: a name derived from the lake's path"
        )

    job = subparsers.add_parser("job", help="run one job on a data folder or lake")
    job.add_argument("name", choices=list(all_jobs()), metavar="NAME")
    job.add_argument("data_dir")
    job.add_argument("options", nargs="*", type=_pair, metavar="OPTION=VALUE")
    job.add_argument("--save", help="a new folder for the whole result, as Parquet")
    job.set_defaults(handler=_job)
    subparsers.add_parser("list", help="list the jobs")
    return parser
