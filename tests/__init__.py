"""Library test suite. All data generated by the tests, including usernames and log lines, is synthetic."""
