"""Run a job from the command line."""

from dinelens.cli import main

if __name__ == "__main__":
    main()
