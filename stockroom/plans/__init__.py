"""Multi-step jobs with sinks: cleaning tables, exports, loads and batch runs."""
