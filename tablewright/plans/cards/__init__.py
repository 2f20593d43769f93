"""Jobs for the `card_holders` table, which contains card usage and a shopper profile per customer."""
