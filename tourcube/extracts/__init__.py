"""Jobs that process many small CSV extracts, each with its own header and download history."""
