"""Query entry points that run the streaming jobs on a folder of input tables.

Each query replays its input in micro-batches into a scratch lake and returns the final table.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartstrata import schemas
from cartstrata.functions.dates import timestamp_ntz_literal
from cartstrata.jobs.build import build_tables
from cartstrata.jobs.parallel import run_in_parallel
from cartstrata.jobs.queries import LOAD_CUTOFFS
from cartstrata.operators.joins import union_all
from cartstrata.sources.files import Folder
from cartstrata.sources.lake import Lake
from cartstrata.sources.landing import restore_to_scratch
from cartstrata.streaming import edits, ingest, matching, windows
from cartstrata.streaming.salting import Salting
