"""The workout warehouse data model: tables, validation rules, calendar and star schema joins."""
