"""Reports over the trip tables and the landed files, one function per report."""
