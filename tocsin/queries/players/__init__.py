"""Reports and streaming tables for accounts, roles and bans."""

DATABASE = "players"
