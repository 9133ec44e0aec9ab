"""DataFrame -> DataFrame operators; they read nothing and write nothing themselves."""
