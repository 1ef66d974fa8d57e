"""Relational operators over keyed records.  Each is a ``DataFrame -> DataFrame`` function."""
