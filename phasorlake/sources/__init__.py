"""Data sources and sinks: tables, capture files, devices and stores."""
