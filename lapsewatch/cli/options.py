"""Parsers and help text for CLI options. Each option has the same meaning in every command."""

from lapsewatch.cli.reports import REPORTS
from lapsewatch.cli.streams import STREAMS
from lapsewatch.modeling.grids import PRESET_GRIDS, Setting
from lapsewatch.plans.raw_inputs import INPUT_FORMATS
from lapsewatch.plans.raw_to_scores import STAGES
from lapsewatch.schemas import SOURCE_TABLES


def name_and_value(text: str) -> tuple[str, str]:
    """Parse `name=value` into a `(name, value)` tuple."""
    name, value = text.split("=", 1)
    return name, value


def tree_setting(text: str) -> Setting:
    """Parse hyperparameters from `n_estimators,max_depth,learning_rate,subsample`."""
    n_estimators, max_depth, learning_rate, subsample = text.split(",")
    return Setting(
        int(n_estimators), int(max_depth), float(learning_rate), float(subsample)
    )


OPTIONS = {
    "source": {"help": "the folder, or the database, that holds the input"},
    "input_format": {
        "choices": INPUT_FORMATS,
        "help": "how the four raw tables are stored",
    },
    "digest": {
        "type": name_and_value,
        "action": "append",
        "metavar": "TABLE=MD5",
        "help": "read each raw table from the CSV file that the source keeps under this MD5",
    },
    "output": {"help": "the folder to write to"},
    "table": {"help": "the location of a table that a job wrote, or of plain Parquet"},
    "features": {"help": "the location of the feature table"},
    "cutoff": {"type": int, "metavar": "yyyyMMdd", "help": "the last day that counts"},
    "months": {
        "type": int,
        "nargs": "+",
        "metavar": "yyyyMM",
        "help": "the months to write",
    },
    "delivery": {
        "help": "a name for this delivery; one that was already applied is ignored"
    },
    "store": {"help": "the folder of the dataset store"},
    "version": {"type": int, "help": "the number of a dataset version"},
    "keep": {"type": int, "help": "how many of the newest dataset versions stay"},
    "source_table": {"choices": list(SOURCE_TABLES), "help": "whose files to load"},
    "run_log": {"help": "the folder of logged runs, their trials and their models"},
    "run_id": {"help": "the id of a logged run"},
    "experiment": {"help": "the name under which runs are compared"},
    "setting": {
        "type": tree_setting,
        "metavar": "TREES,DEPTH,RATE,SUBSAMPLE",
        "help": "how to grow the trees",
    },
    "grid": {
        "choices": list(PRESET_GRIDS),
        "help": "the preset that the next options change",
    },
    "n_estimators": {"type": int, "nargs": "+", "help": "numbers of trees to try"},
    "max_depth": {"type": int, "nargs": "+", "help": "depths to try"},
    "learning_rate": {"type": float, "nargs": "+", "help": "learning rates to try"},
    "subsample": {
        "type": float,
        "nargs": "+",
        "help": "shares of the rows for each tree to try",
    },
    "folds": {"type": int, "help": "the number of cross-validation folds"},
    "hold_out": {
        "choices": ["rows", "users"],
        "help": "what is drawn into the test side",
    },
    "parallel_fits": {"type": int, "help": "how many models are fitted at a time"},
    "stage": {"choices": STAGES, "help": "run only this stage"},
    "job": {"choices": list(STREAMS), "help": "which stream to run"},
    "every": {
        "help": "keep running, with this pause between batches, such as '1 minute'"
    },
    "files_per_batch": {
        "type": int,
        "help": "how many new files a batch takes at most",
    },
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "REPORT",
        "help": "one of %(choices)s",
    },
}
