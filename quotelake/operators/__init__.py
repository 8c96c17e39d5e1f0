"""DataFrame -> DataFrame building blocks. No operator collects data to the driver except
the bounded lexicon used to inline polarity weights (see ``polarity``)."""
