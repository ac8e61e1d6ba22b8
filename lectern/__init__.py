"""lectern: batch and streaming analytics for an online-course platform, written as Spark jobs.

The library turns raw platform exports (chapter views, course catalogues, learner
records, application logs, live log lines, a course-view topic, exam results, loan
exports and subtitle files) into reports: course engagement rankings, log reports,
exam statistics, keyword counts, loan enrichment and live sliding-window leaderboards.

Layout:
  sources/    declared table schemas, file readers and writers
  functions/  column expressions (parsing, pass rules, tokens, keyed random draws)
  operators/  reusable DataFrame operators (size-checked lookups, distributed ranking,
              pivots, quarantine splits)
  plans/      the workloads as DataFrame -> DataFrame transforms
  streaming/  stream sources, windowed aggregations, exactly-once sinks and stream jobs
  jobs        entry points that read a table folder and run one report
"""

__version__ = "0.1.0"
