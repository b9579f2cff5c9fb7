"""Jobs: compositions of readers and operators that answer one question each."""
