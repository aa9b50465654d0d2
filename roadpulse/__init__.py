"""Road-alert analytics on Spark.

Polled snapshots of crowd-sourced road alerts (accidents, jams, hazards,
closures, police) become a clean, de-duplicated alert table in each city's
local time; daily counts, drill-downs and hotspot grids are derived from it;
and a live, self-expiring view of current alerts is kept from the message
stream.  Every step is a DataFrame transformation, so the same code serves
batch jobs and Structured Streaming.

Packages:

* ``functions``  -- Column helpers (parsing, local time, labels, map styling).
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, summaries,
  hotspots, live view).
* ``sources``    -- readers and writers (archive, city files, messages,
  keyed serving tables).
* ``streaming``  -- Structured Streaming jobs (live change log, expiry,
  hourly archive).
* ``plans``      -- whole jobs that read a table folder and return results.
"""

__version__ = "0.1.0"
