"""Sources and sinks: topic landings, files and Avro data."""
