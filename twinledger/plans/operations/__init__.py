"""Daily regression operations: status checks, job release, table patches and run orchestration."""
