"""boxrate: daily container-freight price estimation on Apache Spark.

The library turns contract ("datapoint") and charge feeds, exchange rates and
port/region dimensions into daily mean and median USD prices per lane and
container type, flags whether enough distinct companies and carriers stand
behind each figure, and keeps a before/after audit of every run.

Every job is a DataFrame-to-DataFrame function; only the modules under
``boxrate.sources``, ``boxrate.plans`` and ``boxrate.streaming`` read or write
storage.
"""

from boxrate.params import Params

__all__ = ["Params"]
