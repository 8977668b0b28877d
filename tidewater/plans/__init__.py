"""Named jobs. Each public function takes input DataFrames (or a session and folders) and returns a
DataFrame; entry points that write tables also take the output folder."""
